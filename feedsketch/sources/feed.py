"""Declared schemas and readers.

The feed lands as Parquet.  Jobs never infer its schema: they read with the
declared one below and, for batch reads, first compare it with the file's
footer schema so that a file of another shape fails loudly instead of being
read as nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("lang", T.StringType()),
    ]
)

# One row per delivered post.  post_id is not unique: the feed redelivers.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user", USER_SCHEMA),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reply_to_post_id", T.LongType()),
        T.StructField("repost_of_post_id", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("repost_count", T.LongType()),
    ]
)

FOLLOWS_SCHEMA = T.StructType(
    [
        T.StructField("follower_id", T.LongType()),
        T.StructField("followee_id", T.LongType()),
        T.StructField("followed_at", T.TimestampType()),
    ]
)

UNFOLLOWS_SCHEMA = T.StructType(
    [
        T.StructField("follower_id", T.LongType()),
        T.StructField("followee_id", T.LongType()),
        T.StructField("unfollowed_at", T.TimestampType()),
    ]
)

POST_DELETIONS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

WATCH_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

WATCH_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("watch_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

_SCHEMAS = {
    "feed_posts": FEED_SCHEMA,
    "follows": FOLLOWS_SCHEMA,
    "unfollows": UNFOLLOWS_SCHEMA,
    "post_deletions": POST_DELETIONS_SCHEMA,
    "watch_words": WATCH_WORDS_SCHEMA,
    "watch_accounts": WATCH_ACCOUNTS_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """The landed files do not have the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(dtype: T.DataType):
    """Names and types of a schema, ignoring nullability and metadata."""
    if isinstance(dtype, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def check_schema(spark: SparkSession, path: str | list[str], declared: T.StructType) -> None:
    """Raise unless the footer schema of ``path`` matches ``declared``.

    Only Parquet footers are read; this costs one small metadata job.
    """
    landed = spark.read.format("parquet").load(path).schema
    if _shape(landed) != _shape(declared):
        raise SchemaMismatchError(
            f"{path}: expected {declared.simpleString()}, found {landed.simpleString()}"
        )


def read_table(spark: SparkSession, path: str | list[str], schema: T.StructType, verify: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, optionally verified."""
    if verify:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).format("parquet").load(path)


def read_feed(spark: SparkSession, path: str | list[str], verify: bool = True) -> DataFrame:
    """The feed as landed, nested ``user`` struct included."""
    return read_table(spark, path, FEED_SCHEMA, verify)


def read_follows(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    return read_table(spark, path, FOLLOWS_SCHEMA, verify)


def read_unfollows(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    return read_table(spark, path, UNFOLLOWS_SCHEMA, verify)


def read_post_deletions(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    return read_table(spark, path, POST_DELETIONS_SCHEMA, verify)


def read_watch_words(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    return read_table(spark, path, WATCH_WORDS_SCHEMA, verify)


def read_watch_accounts(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    return read_table(spark, path, WATCH_ACCOUNTS_SCHEMA, verify)


def read_feed_stream(
    spark: SparkSession,
    directory: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a stream of landed Parquet files under ``directory``.

    ``file_glob`` restricts which names count as the feed, so a folder that
    holds other tables can still be streamed.  A name may be that of a file or
    of a folder of part files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{directory}/{file_glob}" if file_glob else directory)


def flat_posts(feed: DataFrame) -> DataFrame:
    """The flat post form every summary reads: post_id, ts, user_id, text.

    ``ts`` is the arrival time, which places rows in batches.  Nothing is
    filtered, trimmed or de-duplicated.
    """
    return feed.select(
        F.col("post_id"),
        F.col("received_at").alias("ts"),
        F.col("user.id").alias("user_id"),
        F.col("text"),
    )


def author(feed_col: str = "user") -> Column:
    return F.col(f"{feed_col}.id")
