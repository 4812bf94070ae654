"""Feed bodies: ``{"data": {"children": [{"data": {"title": ..., "selftext": ...}}]}}``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_union,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    max_by,
    pmod,
    posexplode,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rollcall.functions.arithmetic import coalesce_zero, total
from rollcall.functions.dates import utc_date
from rollcall.functions.evaluation import evaluate_once
from rollcall.functions.strict_json import (
    json_type,
    json_string,
    mark_strings,
    parse_marked,
)
from rollcall.operators.joins import fits_broadcast
from rollcall.operators.posts import is_kept, post_length
from rollcall.sources.tables import repartition_small_input
from rollcall.storage.workspace import materialize

ENVELOPE_SCHEMA = "struct<data struct<children array<{child}>>>"
POST_SCHEMA = "struct<title string, selftext string>"

OK = "ok"
FETCH_FAILED = "fetch_failed"
PARSE_FAILED = "parse_failed"

# Sort keys for a URL's download attempts.
ATTEMPT_ORDER = ("fetched_at", "fetch_id")

# Size of the bitmap filter in ``select_responses``, in 64-bit words.
_BITMAP_FILTER_WORDS = 1 << 21


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest download attempt for each URL."""
    value_columns = [name for name in responses.columns if name != "url"]
    latest = max_by(struct(*value_columns), struct(*ATTEMPT_ORDER))
    return (
        responses.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")
    )


def latest_attempts(responses: DataFrame, *by: str) -> DataFrame:
    """Return the ``fetch_id`` of each group's latest attempt without reading response bodies."""
    latest_fetch_id = F.max(struct(*ATTEMPT_ORDER))["fetch_id"]
    return responses.groupBy(*by).agg(latest_fetch_id.alias("fetch_id"))


def select_responses(responses: DataFrame, selected_fetches: DataFrame) -> DataFrame:
    """Join a scan of the download log to a materialized table of unique ``fetch_id`` values.

    Unmatched responses are filtered map-side: by a broadcast join if ``selected_fetches`` is small
    enough, otherwise by a fixed-size Bloom filter applied before the join.
    """
    if fits_broadcast(selected_fetches):
        return repartition_small_input(
            responses.join(broadcast(selected_fetches), "fetch_id"), scan=responses
        )
    word_index = pmod(
        xxhash64(shiftright("fetch_id", 6)), lit(_BITMAP_FILTER_WORDS)
    ).alias("_word")
    bit_mask = expr("shiftleft(1L, int(fetch_id & 63))")
    bitmap = broadcast(
        selected_fetches.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    with_bitmap = responses.select("*", word_index).join(bitmap, "_word")
    candidates = with_bitmap.filter(bit_mask.bitwiseAND(col("_bits")) != 0)
    return candidates.select(*responses.columns).join(selected_fetches, "fetch_id")


def parse_feeds(
    responses: DataFrame, **extra_fields: Callable[[Column], Column]
) -> DataFrame:
    """Parse ``body``, adding ``status`` and the ``posts`` array.

    Parsing is all or nothing: one child without a string title and body invalidates the whole feed.
    ``posts`` is null unless the status is ``ok``. ``extra_fields`` maps additional post fields to
    functions that parse their values, as encoded by ``mark_strings``.
    """
    parsers = {"title": json_string, "selftext": json_string, **extra_fields}

    def parse_post(child: Column) -> Column:
        return struct(
            *(parse(child["data"][name]).alias(name) for name, parse in parsers.items())
        )

    fields = ", ".join(f"{name} string" for name in parsers)
    children = _parse_children(col("body"), f"struct<data struct<{fields}>>")
    parsed = responses.withColumn(
        "posts", evaluate_once(transform(children, parse_post))
    )
    is_valid = forall("posts", _is_valid_post)
    status = (
        when(isnull("body"), FETCH_FAILED).when(is_valid, OK).otherwise(PARSE_FAILED)
    )
    return parsed.withColumns({"status": status, "posts": when(is_valid, col("posts"))})


def quarantine(feeds: DataFrame) -> DataFrame:
    """Return failed and unparsable downloads, with their status as the ``reason``."""
    status = col("status")
    return feeds.filter(status != OK).select(
        "fetch_id", "url", "fetched_at", status.alias("reason"), "body"
    )


def flatten_posts(feeds: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Explode parsed feeds to one row per post: ``keep_columns`` and ``pos, title, selftext``."""
    posts = feeds.select(*keep_columns, posexplode("posts").alias("pos", "post"))
    return (
        posts.withColumn("pos", col("pos").cast("long"))
        .select("*", "post.*")
        .drop("post")
    )


def count_posts() -> Column:
    """Return the number of posts in a parsed feed."""
    return coalesce_zero(array_size("posts")).cast("long")


def with_post_counts(feeds: DataFrame) -> DataFrame:
    """Add ``n_posts``, ``n_kept`` (posts passing ``is_kept``) and their length, ``kept_chars``."""
    kept_posts = F.filter(
        "posts", lambda post: is_kept(post["title"], post["selftext"])
    )
    kept_chars = aggregate(
        kept_posts,
        lit(0).cast("long"),
        lambda acc, post: acc + post_length(post["title"], post["selftext"]),
    )
    return feeds.withColumns(
        {
            "n_posts": count_posts(),
            "n_kept": coalesce_zero(array_size(kept_posts)).cast("long"),
            "kept_chars": coalesce_zero(kept_chars),
        }
    )


def daily_ingest_counts(feeds: DataFrame) -> DataFrame:
    """Count downloads and posts per UTC day. Unparsable bodies count as successful downloads."""
    status = col("status")
    per_feed = with_post_counts(feeds).select(
        utc_date("fetched_at").alias("fetch_date"), "status", "n_posts", "n_kept"
    )
    return per_feed.groupBy("fetch_date").agg(
        count_if(status != FETCH_FAILED).alias("feeds_success"),
        count_if(status == FETCH_FAILED).alias("feeds_failed"),
        count_if(status == PARSE_FAILED).alias("feeds_unparsed"),
        total("n_posts").alias("posts_success"),
        (total("n_posts") - total("n_kept")).alias("posts_filtered"),
    )


def salvage_posts(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Recover valid posts from feeds rejected for invalid ones, which ``n_unsound`` counts."""
    posts = transform(_parse_records(col("body"), POST_SCHEMA), _extract_post)
    n_invalid = array_size(F.filter("posts", lambda post: ~_is_valid_post(post))).cast(
        "long"
    )
    invalid_feeds = (
        responses.select(*keep_columns, evaluate_once(posts).alias("posts"))
        .withColumn("n_unsound", n_invalid)
        .filter("n_unsound > 0")
    )
    return flatten_posts(invalid_feeds, *keep_columns, "n_unsound").dropna(
        subset=["title", "selftext"]
    )


def audit_fields(responses: DataFrame) -> DataFrame:
    """Profile how often and when each post field has each JSON type, including invalid feeds."""
    records = responses.select(
        "fetched_at",
        explode(_parse_records(col("body"), "map<string, string>")).alias("record"),
    ).filter(isnotnull("record"))
    # Add a null sentinel field to every record; its count is the total number of records.
    field_names = array_union(map_keys("record"), array(lit(None)))
    fields = transform(
        field_names,
        lambda name: struct(
            json_string(name).alias("field"),
            json_type(try_element_at("record", name)).alias("kind"),
        ),
    )
    profile = materialize(
        records.select("fetched_at", inline(fields))
        .groupBy("field", "kind")
        .agg(
            count("*").alias("n"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    n_records = profile.filter(isnull("field")).select(F.sum("n")).scalar()
    share = (col("n") / n_records).alias("share")
    return profile.filter(isnotnull("field")).select(
        "field", "kind", "n", share, "first_seen_at", "last_seen_at"
    )


def _parse_children(body: Column, child_schema: str) -> Column:
    envelope = parse_marked(
        mark_strings(body), ENVELOPE_SCHEMA.format(child=child_schema)
    )
    return envelope["data"]["children"]


def _parse_records(body: Column, record_schema: str) -> Column:
    """Parse each child's ``data`` object, returning null for children without one.

    A single child of the wrong type makes the whole body fail the schema. Only those bodies are
    reparsed one child at a time. String children are marked, so they are never parsed as objects.
    """
    child_schema = f"struct<data {record_schema}>"
    raw_children = _parse_children(body, "string")
    fallback = transform(raw_children, lambda child: parse_marked(child, child_schema))
    return coalesce(_parse_children(body, child_schema), fallback)["data"]


def _extract_post(record: Column) -> Column:
    return struct(
        json_string(record["title"]).alias("title"),
        json_string(record["selftext"]).alias("selftext"),
    )


def _is_valid_post(post: Column) -> Column:
    return post["title"].isNotNull() & post["selftext"].isNotNull()
