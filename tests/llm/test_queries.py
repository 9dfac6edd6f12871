"""The document reports against plain computations over the odd tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from feedsketch.llm import queries

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(odd):
    rows = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows, key=lambda r: r["doc_id"])}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def found(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def groups(texts, size, near):
    """Each text's shingle count and the smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(f"[^{SPACE}]+", text.translate(LOWER))
        n = min(size, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    label, ids = {i: i for i in sets}, sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for at, i in enumerate(ids):
        for j in ids[at + 1:]:
            if 100 * len(sets[i]) < near * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if label[i] != label[j] and 100 * both >= near * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_piece_encoding(spark, odd, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text, add_eos=True)
        expected[i] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert found(queries.piece_encoding(spark, odd), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_files(spark, odd, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found(queries.token_file_output(spark, odd), "start", "n_tokens", "ids_crc32") == expected


def test_line_dedup(spark, odd, texts):
    holders = {}
    lines = {i: [(line, line.strip(SPACE).translate(LOWER)) for line in text.split("\n")] for i, text in texts.items()}
    for i, split in lines.items():
        for _, key in split:
            holders.setdefault(key, i)
    expected = {}
    for i, split in lines.items():
        kept = [line for line, key in split if len(key) < 10 or holders[key] == i]
        expected[i] = (len(split), len(split) - len(kept), sha("\n".join(kept)))
    assert found(queries.line_dedup(spark, odd), "n_lines", "n_dropped", "kept_sha256") == expected


def test_exact_dedup(spark, odd, texts):
    bare = {i: re.sub(f"[{SPACE}]", "", text) for i, text in texts.items()}
    same = {}
    for i, text in bare.items():
        same.setdefault(text, []).append(i)
    expected = {}
    for text, ids in same.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (keep, len(ids), i == keep, sha(text)) for i in ids}
    assert found(queries.exact_dedup(spark, odd), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_dedup(spark, odd, texts):
    expected = {i: (n, label, i == label) for i, (n, label) in groups(texts, 2, 80).items()}
    assert found(queries.near_dedup(spark, odd), "n_shingles", "component_id", "kept") == expected


def test_shingle_join(spark, odd, texts):
    assert found(queries.shingle_join(spark, odd), "n_shingles", "component_id") == groups(texts, 3, 90)


def test_license_phrases(spark, odd, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = {}
    for i, text in texts.items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate(LOWER))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    result = queries.license_scan(spark, odd)
    assert found(result, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in result.collect())


def test_predictions_on_held_out_documents(spark, odd, texts):
    docs = {r["doc_id"]: r for r in pq.read_table(os.path.join(odd, "documents.parquet")).to_pylist()}
    languages = found(queries.language_predictions(spark, odd), "held_out", "lang_pred", "score")
    assert {i: v[0] for i, v in languages.items()} == {i: fold(i, 4) == 2 for i in docs}
    judged = [v[1] == docs[i]["lang"] for i, v in languages.items() if v[0] and docs[i]["lang"] and any(c.isalpha() for c in texts[i])]
    assert np.mean(judged) > 0.95

    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(os.path.join(odd, "labels.parquet")).to_pylist()}
    quality = found(queries.quality_scores(spark, odd), "held_out", "score", "predicted")
    assert all(v[0] == (fold(i, 5) == 0) and 0 <= v[1] <= 1 and v[2] == (v[1] >= 0.3) for i, v in quality.items())
    assert np.mean([v[2] == labels[i] for i, v in quality.items() if v[0] and labels.get(i) is not None]) > 0.85


def test_leaks_and_pseudonyms_name_documents_of_the_table(spark, odd, texts):
    assert {r.doc_id for r in queries.benchmark_leaks(spark, odd).collect()} <= set(texts)
    hidden = found(queries.personal_data_pseudonyms(spark, odd), "text")
    assert hidden.keys() == texts.keys()
    mail = re.compile(r"[\w.]+@[\w.]+\w")
    assert not any(a in (hidden[i][0] or "") for i, text in texts.items() for a in mail.findall(text) if len(a) > 12)
