"""Parse batch-write requests for the key-value order store and scan the resulting items.

A request is JSON such as ``{"mystore": [{"PutRequest": {"Item": {...}}}]}``. Requests apply in
``batch_id`` order and their puts in list order; a put overwrites the whole item with the same key.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from stowline.functions.attributes import (
    ITEM_TYPE,
    NUMBER_TAG,
    TEXT_TAG,
    parse_number,
    get_string_attribute,
)
from stowline.operators.keyed import latest_per_key
from stowline.operators.ordering import with_row_number_and_lag, with_global_row_number
from stowline.operators.rowwise import repartition_if_small
from stowline.sources.storage import materialize

STORE_NAME = "mystore"
KEY_COLUMNS = ("clientid", "created")
VERSION_COLUMNS = ("batch_id", "put_position")

# The name is random so a request cannot forge the JSON envelope it is wrapped in for parsing.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_NESTED_VALUE = rf'"[{TEXT_TAG}{NUMBER_TAG}]"\s*+:\s*+[\[{{]'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# A nested value is stored as one string, which may be longer than any string in its request.
_LOSSLESS_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def read_entries(requests: DataFrame, store_name: str = STORE_NAME) -> DataFrame:
    """Parse requests into one row per entry for the store, plus one per malformed request.

    Returns the version and key columns, ``item`` and the rejection reason ``refusal``: null for a
    valid put, "missing_key" unless both key values are non-empty strings, and "unreadable_file"
    for invalid JSON. A malformed request gets position 0 and its text is preserved in ``body``.
    """
    is_valid_json = get("framed", 1)[_END_MARKER].isNotNull() & (size("framed") == 2)
    has_key = (col("clientid") != "") & (col("created") != "")
    is_malformed = col("body").isNotNull()
    rejection_reason = (
        when(is_malformed, "unreadable_file")
        .when(has_key, None)
        .otherwise("missing_key")
    )
    return (
        _parse_requests(repartition_if_small(requests), store_name)
        .select(
            "batch_id",
            when(~is_valid_json, col("body")).alias("body"),
            when(is_valid_json, get("framed", 0)[store_name]).alias("entries"),
        )
        .select("batch_id", "body", posexplode_outer("entries").alias("index", "entry"))
        .where(is_malformed | col("index").isNotNull())
        .withColumn("put_position", coalesce(col("index") + 1, lit(0)))
        .withColumn("item", col("entry.PutRequest.Item"))
        .withColumns({name: get_string_attribute(name) for name in KEY_COLUMNS})
        .withColumn("item", _deduplicate_attributes(col("item")))
        .select(
            *VERSION_COLUMNS,
            *KEY_COLUMNS,
            "item",
            rejection_reason.alias("refusal"),
            "body",
        )
    )


def get_latest_puts(
    entries: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the key, version and full ``item`` of the latest put for each key.

    If ``columns`` is given, those expressions are returned instead of the item. They are projected
    before the shuffle, so a narrow scan shuffles little data.
    """
    projection = (
        ["item"]
        if columns is None
        else [expr.alias(name) for name, expr in columns.items()]
    )
    puts = entries.where(col("refusal").isNull()).select(
        *KEY_COLUMNS, *VERSION_COLUMNS, *projection
    )
    return latest_per_key(puts, KEY_COLUMNS, VERSION_COLUMNS)


def drop_superseded_puts(entries: DataFrame) -> DataFrame:
    """Keep only the latest put for each key, along with all rejected entries."""
    rejection_key = when(col("refusal").isNotNull(), struct(*VERSION_COLUMNS))
    keyed_entries = entries.withColumn("_refused", rejection_key)
    return latest_per_key(
        keyed_entries, (*KEY_COLUMNS, "_refused"), VERSION_COLUMNS
    ).drop("_refused")


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the version, reason (``refusal``) and JSON ``text`` of each rejected entry."""
    return entries.where(col("refusal").isNotNull()).select(
        *VERSION_COLUMNS, "refusal", coalesce("body", to_json("item")).alias("text")
    )


def with_item_as_json(df: DataFrame) -> DataFrame:
    """Serialize ``item`` to JSON, which is far more compact than one map per attribute."""
    return df.withColumn("item", to_json("item"))


def with_item_as_map(df: DataFrame) -> DataFrame:
    """Deserialize ``item`` to a map; the inverse of :func:`with_item_as_json`."""
    return df.withColumn("item", from_json("item", ITEM_TYPE, _LOSSLESS_JSON_OPTIONS))


def classify_put_outcomes(entries: DataFrame) -> DataFrame:
    """Classify each entry as "inserted", "replaced", "unchanged" or "refused".

    Items are compared by a SHA-256 digest of their sorted attributes to avoid shuffling them.
    """
    names = sort_array(map_keys("item"))
    content = struct(names, transform(names, lambda name: col("item")[name]))
    digest = unhex(sha2(to_json(content), 256)).alias("digest")
    parsed_entries = entries.where(col("put_position") > 0)
    digests = materialize(
        parsed_entries.select(*VERSION_COLUMNS, *KEY_COLUMNS, "refusal", digest)
    )
    is_put = col("refusal").isNull()
    puts = with_row_number_and_lag(
        digests.where(is_put),
        KEY_COLUMNS,
        VERSION_COLUMNS,
        "nth_put",
        {"before": "digest"},
    )
    outcome = (
        when(col("nth_put") == 1, "inserted")
        .when(col("digest") == col("before"), "unchanged")
        .otherwise("replaced")
    )
    rejected = digests.where(~is_put).select(
        *VERSION_COLUMNS, *KEY_COLUMNS, lit("refused").alias("outcome")
    )
    return puts.select(
        *VERSION_COLUMNS, *KEY_COLUMNS, outcome.alias("outcome")
    ).unionByName(rejected)


def decode_attributes(items: DataFrame) -> DataFrame:
    """Explode items into one row per string or number attribute, without assuming a fixed schema."""
    number = when(col("tag") == NUMBER_TAG, parse_number(col("value_text")))
    return (
        items.select(*KEY_COLUMNS, explode("item").alias("attribute", "by_tag"))
        .select(*KEY_COLUMNS, "attribute", explode("by_tag").alias("tag", "value_text"))
        .where(col("tag").isin(TEXT_TAG, NUMBER_TAG) & col("value_text").isNotNull())
        .withColumn("value_number", number)
    )


def profile_attributes(items: DataFrame) -> DataFrame:
    """Profile the observed schema: how often each attribute occurs with each type tag."""
    profile = materialize(
        decode_attributes(items)
        .groupBy("attribute", "tag")
        .agg(
            count("*").alias("item_count"),
            count_distinct("value_text").alias("distinct_values"),
        )
    )
    # Every item has the key attributes, so the maximum count is the total number of items.
    total_items = profile.agg(F.max("item_count")).scalar()
    mixed_type_flags = profile.groupBy("attribute").agg(
        (count("*") > 1).alias("mixed_type")
    )
    return profile.withColumn("item_share", col("item_count") / total_items).join(
        mixed_type_flags, "attribute"
    )


def paginate(items: DataFrame, page_size: int) -> DataFrame:
    """Add a 1-based ``page_number`` and ``page_position`` to each item, in key order."""
    _validate_page_size(page_size)
    index = col("_position") - 1
    return (
        with_global_row_number(items, KEY_COLUMNS, "_position")
        .withColumn("page_number", call_function("div", index, lit(page_size)) + 1)
        .withColumn("page_position", (index % page_size + 1).cast("int"))
        .drop("_position")
    )


def get_next_page(
    items: DataFrame, page_size: int, cursor: tuple[str, str] | None = None
) -> DataFrame:
    """Return the page after ``cursor`` (the previous page's last key), or the first page if None."""
    _validate_page_size(page_size)
    return (
        (items if cursor is None else filter_after_key(items, cursor))
        .orderBy(*KEY_COLUMNS)
        .limit(page_size)
    )


def filter_after_key(items: DataFrame, key: tuple[str, str]) -> DataFrame:
    """Return items that sort after ``key``. The first predicate lets the scan skip earlier clients."""
    client_id, created = key
    return items.where(col("clientid") >= client_id).where(
        (col("clientid") > client_id) | (col("created") > created)
    )


def _parse_requests(requests: DataFrame, store_name: str) -> DataFrame:
    """Add ``framed``, which for valid JSON is an array of exactly the request and an end marker.

    Spark's parsers stop after the first value, so the body is wrapped to detect trailing content.
    ``from_json`` drops a whole list if one entry mismatches the schema, and accepts an object where
    a string is expected. Such requests are reparsed as VARIANT, which nulls only the invalid part.
    """

    def build_schema(item_type: str) -> str:
        entries_type = f"array<struct<PutRequest: struct<Item: {item_type}>>>"
        return f"array<struct<`{store_name.replace('`', '``')}`: {entries_type}, {_END_MARKER}: boolean>>"

    def cast_to_string(tag: Column, value: Column) -> Column:
        is_nested = schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
        return when(
            ~(tag.isin(TEXT_TAG, NUMBER_TAG) & is_nested), value.try_cast("string")
        )

    def normalize_entry(entry: Column) -> Column:
        item = entry["PutRequest"]["Item"]
        attributes = transform_values(
            item, lambda _, tagged: transform_values(tagged, cast_to_string)
        )
        return struct(struct(attributes))

    envelope = concat(
        lit(f'{{"{_END_MARKER}":['), "body", lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    variant_result = try_variant_get(
        try_parse_json(envelope),
        f"$.{_END_MARKER}",
        build_schema("map<string, map<string, variant>>"),
    )
    fallback_result = transform(
        variant_result,
        lambda part: struct(
            transform(part[store_name], normalize_entry), part[_END_MARKER]
        ),
    ).cast(build_schema(ITEM_TYPE))
    fast_parse = from_json(
        envelope,
        f"{_END_MARKER} {build_schema(ITEM_TYPE)}, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    fast_result = when(col("fast.misfit").isNull(), col("fast")[_END_MARKER])
    needs_fallback = fast_result.isNull() | col("body").rlike(_NESTED_VALUE)
    parsed = coalesce(when(needs_fallback, fallback_result), fast_result)
    return requests.withColumn("fast", fast_parse).withColumn("framed", parsed)


def _deduplicate_attributes(item: Column) -> Column:
    """Keep the first value of each attribute, as a map lookup does. JSON allows duplicate keys."""
    names = array_distinct(map_keys(item))
    deduplicated = map_from_arrays(names, transform(names, lambda name: item[name]))
    return when(size(names) < size(item), deduplicated).otherwise(item)


def _validate_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError("the page size must be at least 1")
