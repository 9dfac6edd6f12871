"""Near duplicates send only the texts that are compared in full from step to step."""

import glob
import random

from feedsketch.llm.near_dedup import near_duplicates
from feedsketch.session import checkpoint_root


def test_texts_without_a_partner_stay_where_they_are(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(40)}" for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " end"), (301, texts[7] + " stop")], "doc_id long, text string")
    folders = checkpoint_root(spark).removeprefix("file:") + "/feedsketch/candidate-texts/*"
    before = set(glob.glob(folders))
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, size=2).collect()}
    assert found == {i: 7 if i >= 300 else i for i in range(302)}
    sent = [spark.read.parquet(folder).count() for folder in set(glob.glob(folders)) - before]
    assert sent and max(sent) < 30


def test_sets_of_unlike_size_are_no_pairs(spark):
    docs = []
    for i in range(20):
        words = [f"t{i}w{n}" for n in range(60)]
        # A text and its first half have about half of their word pairs in common.
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:32]))]
    # A repeated id may link by any of its texts.
    docs += [(40, docs[0][1].replace("t0", "u")), (40, "one two three"), (41, docs[0][1].replace("t0", "u") + " end"), (42, None), (None, docs[0][1])]
    folders = checkpoint_root(spark).removeprefix("file:") + "/feedsketch/leader-pairs/*"
    before = set(glob.glob(folders))
    found = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size=2).collect()}
    assert found == {(i, 40 if i == 41 else i) for i in range(43)} | {(None, None)}
    pairs = [tuple(r) for folder in set(glob.glob(folders)) - before for r in spark.read.parquet(folder).distinct().collect()]
    assert pairs == [(41, 40)]
