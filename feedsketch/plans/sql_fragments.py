"""SQL fragments (DuckDB dialect) shared by the reference queries beside each job.

The reference queries restate each exactly defined report in plain SQL
over the tables registered as views under their own names; tests compare
the Spark jobs with them.
"""

# Epoch-aligned bucket of received_at, ``{micros}`` microseconds long, as a UTC timestamp.
BUCKET = "make_timestamp(epoch_us(received_at) - epoch_us(received_at) % {micros})"

# UTC day of received_at.
DAY = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"

# Tokens of a post: split at spaces, trailing empty tokens dropped, '' is one empty token.
TOKENS = (
    "CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] "
    "WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split(rtrim(text, ' '), ' ') END"
)


def bucket(seconds: int) -> str:
    return BUCKET.format(micros=seconds * 1_000_000)
