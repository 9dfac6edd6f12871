from pyspark.sql import functions as F

from feedsketch.functions.hashing import hash_coefficients, python_key_hashes, with_key_hashes
from feedsketch.functions.text import hashtags, tokens
from feedsketch.functions.time import day_of, floor_time


def test_tokens_follow_a_plain_space_split(spark):
    texts = ["", " ", "   ", " a", "a  b ", "a\tb #x", "line\n#hidden #data", "#Spark  #data,", None, "# a#b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got == [[""], [], [], ["", "a"], ["a", "", "b"], ["a\tb", "#x"], ["line\n#hidden", "#data"],
                   ["#Spark", "", "#data,"], None, ["#", "a#b"]]


def test_hashtags_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("#spark #spark politics",), ("#Spark  #data,",), ("line\n#hidden #data",)], "text string")
    got = [r[0] for r in df.select(hashtags("text")).collect()]
    assert got == [["#spark", "#spark"], ["#Spark", "#data,"], ["#data"]]


def test_buckets_are_epoch_aligned_in_utc(spark):
    df = spark.createDataFrame([("2026-02-02 23:59:59.999999",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    row = df.select(floor_time("ts", 100).alias("b"), day_of("ts").alias("d")).collect()[0]
    assert row["b"].isoformat() == "2026-02-02T23:58:20"
    assert row["d"].isoformat() == "2026-02-02"


def test_hash_family_matches_its_published_values(spark):
    assert hash_coefficients(1, 1)[0] == (1944937859, 834254397, 1439804319)
    assert python_key_hashes(42, 1, 3) == [1946110421, 1941481814, 1412657011]
    df = with_key_hashes(spark.createDataFrame([(42,)], "k long"), "k", 1, 3)
    assert df.collect()[0]["_hashes"] == [1946110421, 1941481814, 1412657011]
