"""The manifest against a plain Merkle tree over made-up documents."""

import hashlib

from feedsketch.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string"
COLUMNS = ("doc_id", "source", "text")


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The node above a list of nodes, and each one's siblings on the way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            ways[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[i] = place // 16
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def fold(node, way):
    for before, after in way:
        node = h(before, node, after)
    return node


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[1] == s) if s is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for s in sources]
    trees = [climb([leaf(r) for r in g]) for g in groups]
    root, above = climb([t[0] for t in trees])
    found = {}
    for group, (subroot, ways), top in zip(groups, trees, above):
        for row, way in zip(group, ways):
            got = received.get(row[0])
            folded = fold(leaf(got), way + top) if got else None
            found[row[0]] = (row[0], leaf(row), subroot, root, h(*(b + a for b, a in way + top)), folded, folded == root)
    return found


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i * 37 - 5000, None if i % 11 == 0 else f"s{i % 3}" if i % 2 else "", None if i % 13 == 0 else f"Text é {i}") for i in range(700)]
    rows += [(10**12 + i, "far", "same") for i in range(3)] + [(-(2**63), "alone", ""), (2**63 - 1, "s1", "last")]
    received = {r[0]: (r[0], r[1], r[2].lower()) if r[2] and r[0] % 5 == 0 else r for r in rows if r[0] % 17}
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    copy = spark.createDataFrame([(*r, "x") for r in received.values()], SCHEMA)
    found = {r.doc_id: tuple(r) for r in manifest.verify_documents(docs, copy, COLUMNS).collect()}
    assert found == expected(rows, received)


def test_arrays_of_a_large_tree_are_reduced_together(spark):
    rows = [(i, "s", str(i)) for i in range(4096 + 17)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.doc_id: tuple(r) for r in manifest.verify_documents(docs, docs, COLUMNS).collect()}
    assert found == expected(rows, {r[0]: r for r in rows})


def test_repeated_missing_and_empty_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "a", "z"), (None, "a", "n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = manifest.verify_documents(docs, docs, COLUMNS).collect()
    assert len(found) == 5
    assert all(r.verified == (r.doc_id is not None) for r in found)
    assert {r.leaf for r in found} == {leaf(r) for r in rows}
    assert len({r.proof_sha256 for r in found if r.doc_id == 1}) == 2
    assert manifest.verify_documents(docs.limit(0), docs, COLUMNS).collect() == []
