"""Small tables, made up for these tests, with the rows that trip document jobs: nulls, empties, ties and repeats."""

import os
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from feedsketch.llm import decontamination, exact_dedup, language_id, license_scan, line_dedup, near_dedup, pieces, pseudonyms, quality, token_files

TEXTS = [(1, "One two  three"), (2, "One\ttwo  three "), (3, None), (4, ""), (5, "  "), (6, "One two three!"), (6, "One two three!"),
         (None, "no id"), (7, "word " * 3000), (8, "\nCafé ▁ <s> \x1c İ 日本語\r\n  end  ")]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """The odd rows, with a column whose name the operators use for themselves."""
    return spark.createDataFrame([(*row, "x") for row in TEXTS], f"{SCHEMA}, _text string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_exact_copies_with_and_without_hash_collisions(docs):
    found = rows(exact_dedup.exact_duplicates(docs))
    kept = {r[0]: r[1:4] for r in found}
    assert len(found) == len(TEXTS)
    assert kept[1] == (2, 2, False) and kept[2] == (2, 2, True)  # the longer original stays
    assert kept[3][:2] == kept[4][:2] == (5, 3) and kept[6] == (6, 2, True)
    colliding = exact_dedup.exact_duplicates(docs, hash_of=lambda text: exact_dedup.F.substring(exact_dedup.F.md5(text), 1, 0))
    assert rows(colliding) == found


def test_pieces_are_the_librarys_and_cover_the_text(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.encode_documents(docs, model).collect():
        text = next(t or "" for i, t in TEXTS if i == row.doc_id)
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert row.offsets[0] == 0 and row.offsets[-1] == len(text.encode()) and row.offsets == sorted(row.offsets)


def test_pieces_keep_a_newline_after_the_last_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    for text in (" a b \n", "a  b \n", "a b  \n", "  \n", "a  b \n\n", "a  b  "):
        ids, offsets = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode(text) and offsets[-1] == len(text)


def test_offsets_come_from_the_normalised_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    text = " a word  and another "
    quick, source = encoder.normalised(text)
    encoder.symbols = [b"not in the text"]  # every character is looked up
    slow = encoder.normalised(text)
    assert (quick, list(source)) == slow
    encoder.normalised = lambda text: (b"", np.arange(100) + 7)
    assert encoder.encode("a b")[1][0] == 7


def test_compiled_character_map_normalises_as_the_library():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    compiled = pieces.sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    table = pieces.CharacterMap(compiled)
    for text in ("ﬁ", "①", "\u212b", "㌔", "Ａ"):
        replaced, length = table.longest(text.encode(), 0)
        assert replaced.decode() == rules.normalize(text).lstrip(pieces.SPACE) and length == len(text.encode())
    assert table.longest(b"a", 0) is None


def test_token_files_round_trip(spark, docs, tmp_path):
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(definition)
    token_files.write_token_files(docs, definition, str(tmp_path / "tokens"), block_docs=3)
    start, found = 0, token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    for row in found:
        text = next(t or "" for i, t in TEXTS if i == row.doc_id)
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [0] and row.start == start
        start += len(ids)
    assert token_files.read_token_files(spark, str(tmp_path / "tokens"), doc_id=7).count() == 1


def test_added_tokens_are_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = tokenizers.Tokenizer.from_str(definition)
    for text in ("a <|endoftext|> b", "a<|endoftext|>", "a <|endof text|> b"):
        assert np.frombuffer(token_files.TokenEncoder(definition).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_lines_stay_in_their_first_document(spark):
    table = spark.createDataFrame([(3, "A shared line\nown"), (1, " a SHARED line \na shared line"), (2, "short\nA shared line"),
                                   (4, "short"), (5, None), (None, "a shared line")], SCHEMA)
    assert rows(line_dedup.drop_repeated_lines(table, batches=3)) == sorted([
        (3, "own", 2, 1), (1, " a SHARED line \na shared line", 2, 0), (2, "short", 2, 1), (4, "short", 1, 0), (5, "", 1, 0),
        (None, "a shared line", 1, 0)], key=repr)
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[:n] + [f"x{n}"] * (n % 3)) for n in range(30, 60)] + ["one", "One", "", None, "one two"]
    table = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_dedup.near_duplicates(table, size=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_near_copies_broadcast_no_table_that_grows_with_the_corpus(spark, capsys):
    table = spark.createDataFrame([(i, f"one two three {i % 3}") for i in range(9)], "doc_id long, text string")
    near_dedup.near_duplicates(table, size=2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_leaks_with_other_values_are_found_and_inconsistent_ones_are_not(spark):
    item = "Yesterday morning Maria bought 12 apples and gave Tom 5 km of rope before Maria went home with 12 bags."
    table = spark.createDataFrame([
        (1, f"Before. {item} After."), (2, item.replace("12", "31").replace("Maria", "Paula").replace("km", "miles")),
        (3, item.replace("12 apples", "31 apples").replace("Maria went", "Paula went")), (4, "Nothing of the kind is in this text at all, really."),
        (5, None), (None, item)], SCHEMA)
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(table, items).collect()}
    assert set(found) == {1, 2} and found[1].n_changed == 0 < found[2].n_changed


def test_leaks_of_short_questions_and_of_many_numbers_are_found(spark):
    questions = ["Find the median of 12, 7, 3, 9, 4, 15 and 8.", "What is the capital of France?", "Solve for x: 3x + 7 = 22."]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    table = spark.createDataFrame([(i, f"Some words before, then {q} And words after it.") for i, q in enumerate(questions)]
                                  + [(3, "Find the mean of 1, 2, 3, 4, 5, 6 and 7. What is the price of France?")], SCHEMA)
    found = decontamination.contaminated(table, items).collect()
    assert {(r.doc_id, r.item_id, r.n_changed) for r in found} == {(0, 0, 0), (1, 1, 0), (2, 2, 0)}


def test_one_inconsistent_value_does_not_hide_a_leak(spark):
    item = ("Yesterday morning Maria bought 5 apples and 5 pears at the market near her house, and then she "
            "walked all the way home with Maria and asked how many pieces of fruit there were in the basket.")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    table = spark.createDataFrame([(1, item.replace("with Maria", "with Paula")), (2, item.replace("5 apples", "3 apples").replace("5 pears", "7 pears"))], SCHEMA)
    found = {r.doc_id: r for r in decontamination.contaminated(table, items).collect()}
    assert set(found) == {1, 2} and found[1].n_changed == 1 and found[2].n_changed == 2 and found[2].coverage < 1


def test_license_phrases_and_changed_notices(spark):
    table = spark.createDataFrame([(1, "Under the MIT License! under the mit license"), (2, None), (3, "cc by"),
                                   (4, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"), (None, "CC-BY-NC")], SCHEMA)
    found = {r.doc_id: r for r in license_scan.scan_licenses(table).collect()}
    assert tuple(found[1])[1:7] == (8, 2, 0, 4, "mit", "mit") and tuple(found[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[4].labels == "mit-notice" and found[4].n_base == 0 and found[None].base_labels == "cc-by-nc"


def test_notices_of_other_licenses_are_told_apart(spark):
    gpl, apache = "Licensed under the GNU General Public License version 3", "Licensed under the Apache License, Version 2.0"
    texts = {gpl: "gpl-3-notice", gpl.replace("3", "2"): "", gpl.replace("License v", "Licence v"): "gpl-3-notice", gpl.replace("General", "Lesser General"): "",
             f"It is {gpl}, 2007": "gpl-3-notice", gpl.replace("version 3", "v3"): "gpl-3-notice", apache: "apache-2,apache-2-notice", apache.replace("2.0", "1.1"): ""}
    table = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert [r.labels for r in license_scan.scan_licenses(table).orderBy("doc_id").collect()] == list(texts.values())


def test_pseudonyms_keep_format_and_can_be_undone():
    key = b"a key made up for this test"
    text = "Card 4111 1111 1111 1111, on 2024-02-29 from 10.0.0.255; not 4111111111111112, 2023-02-30 or 1.2.3.999."
    new, found = pseudonyms.pseudonymise(text, key)
    assert found == {"card": 1, "date": 1, "ip": 1} and pseudonyms.pseudonymise(new, key, undo=True)[0] == text
    digits = re.search("Card ([0-9 ]{19}),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert sorted(pseudonyms.permute(i, 50, key) for i in range(50)) == list(range(50))


def test_pseudonyms_reach_all_personal_data():
    """All numbers and secrets here are made up for this test."""
    key, long = b"a key made up for this test", "aB3" * 1500
    hidden = {"card 4111 1111 1111 1111 12/26": "4111 1111 1111 1111", "qty 2 4111 1111 1111 1111": "4111 1111 1111 1111",
              "4111111111111111 123": "4111111111111111", 'TOKEN = "abcdEFGH1234"': "abcdEFGH1234", f"Key={long}": long[-200:],
              "call (555) 123-4567 now": "123-4567", "555-123-4567": "123-4567", "020 7946 0958": "7946", "030/12345678": "12345678",
              "5500 0000 0000 0004 4111 1111 1111 1111": "4111 1111"}
    for text, secret in hidden.items():
        new, found = pseudonyms.pseudonymise(text, key)
        assert found and secret not in new and len(new) == len(text)
        assert pseudonyms.pseudonymise(new, key, undo=True) == (text, found)
    card = pseudonyms.pseudonymise("4111 1111 1111 1111", key)[0]
    assert card in pseudonyms.pseudonymise("qty 2 4111 1111 1111 1111 12/26", key)[0]


def test_card_numbers_among_other_digit_groups_can_be_undone():
    key, numbers = b"a key made up for this test", np.random.default_rng(1)
    for _ in range(300):
        groups = [str(n) for n in numbers.integers(0, 10 ** numbers.integers(1, 7, 12))]
        new, count = pseudonyms.replace_cards(groups, key)
        assert pseudonyms.replace_cards(new, key, undo=True) == (groups, count)


def test_classifiers_learn_and_score_odd_rows(spark, docs):
    table = spark.createDataFrame([(i, ("good plain words " if i % 2 else "BAD!! WORDS!! ") * 3) for i in range(40)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (99, None)], "doc_id long, quality int")
    model = quality.train_quality(table, labels)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in quality.score_quality(table, model).collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    spoken = spark.createDataFrame([("en", "the house and the garden"), ("de", "das Haus und der Garten"), (None, "x"), ("en", None)], "lang string, text string")
    tables = language_id.learn_languages(spoken)
    asked = spark.createDataFrame([(1, "the gardens"), (2, "Gartenhaus und"), (3, "12 !"), (4, None)], SCHEMA)
    assert [r.lang_pred for r in language_id.predict_languages(asked, tables).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    # With no word or n-gram frequent enough to be sent to the tasks, known words are still found in the vocabulary.
    rare = language_id.learn_languages(spoken, least_share=4)
    asked = spark.createDataFrame([(1, "zzz garden"), (2, "Haus"), (2, "Haus the the"), (None, "Garten")], SCHEMA)
    assert not rare.words and not any(rare.grams)
    assert sorted(r.lang_pred for r in language_id.predict_languages(asked, rare).collect()) == ["de", "de", "en", "en"]
    nothing = language_id.learn_languages(spoken.where("lang = 'fr'"))
    assert {tuple(r)[1:] for r in language_id.predict_languages(asked, nothing).collect()} == {("und", 0.0)}


def test_pipeline_filters_keep_columns_and_rows_without_id(spark, docs):
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1 and left.where("doc_id = 1").count() == 0


def test_pseudonyms_of_a_table_can_be_undone(spark, docs):
    # The addresses and the card number are made up for this test.
    many = " ".join(f"user{i}@example.com" for i in range(5000))
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(20, many), (21, "card 4111 1111 1111 1111")], SCHEMA))
    hidden = pseudonyms.pseudonymise_documents(table, "a key made up for this test")
    counts = {r.doc_id: r.n_replaced for r in hidden.collect()}
    assert (counts[20], counts[21], counts[3], counts[4]) == (5000, 1, 0, 0)
    assert rows(pseudonyms.pseudonymise_documents(hidden, "a key made up for this test", undo=True).select("doc_id", "text")) == rows(table)


def test_texts_with_unseen_words_are_stored_once(spark, monkeypatch):
    spoken = spark.createDataFrame([("en", "the house and the garden"), ("de", "das haus und der garten")], "lang string, text string")
    learned = language_id.learn_languages(spoken, least_share=4)
    rows, store = [], language_id.stored

    def counted(df, name):
        table = store(df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(language_id, "stored", counted)
    asked = spark.createDataFrame([(1, "the gardens houses"), (2, "der gartens hauses hauses"), (3, None), (3, "und")], "doc_id long, text string")
    found = language_id.predict_languages(asked, learned).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "en"), (2, "de"), (3, "de"), (3, "und")]
    assert sum(rows) == 4
