"""DuckDB SQL equivalents of the store's scans and reports."""

_DECIMAL_PATTERN = r"'-?[0-9]{1,28}(\.[0-9]{1,10})?'"


def _parse_number(text_expr: str) -> str:
    cast_expr = f"try_cast({text_expr} AS DECIMAL(38, 10))"
    return f"if(regexp_full_match({text_expr}, {_DECIMAL_PATTERN}), {cast_expr}, NULL)"


def text_of(attribute: str) -> str:
    """Return SQL that extracts a string (``S``) attribute, or NULL if there is none."""
    return f"json_extract_string(item, '$.{attribute}.S')"


def number_attribute(attribute: str) -> str:
    """Return SQL that parses a number (``N``) attribute, or NULL if missing or malformed."""
    return _parse_number(f"json_extract_string(item, '$.{attribute}.N')")


_ENTRIES = f"""(
SELECT *, {text_of("clientid")} AS clientid, {text_of("created")} AS created
FROM (
    SELECT batch_id, generate_subscripts(entries, 1)::INT AS put_position,
           json_extract(unnest(entries), '$.PutRequest.Item') AS item
    FROM (SELECT batch_id, json_extract(if(json_valid(body), body, NULL), '$.mystore[*]') AS entries
          FROM store_batches)
))"""

STORED_ITEMS = f"""(
SELECT * FROM {_ENTRIES} WHERE clientid <> '' AND created <> ''
QUALIFY row_number() OVER (
    PARTITION BY clientid, created ORDER BY batch_id DESC, put_position DESC) = 1)"""

_CREATED_AT = """
CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}Z')
     THEN try_strptime(created, '%Y-%m-%dT%H:%MZ') END"""

TYPED_ITEMS = f"""
SELECT clientid, created, {text_of("sku")} AS sku, {text_of("category")} AS category,
       {text_of("colour")} AS colour, {text_of("brand")} AS brand, {text_of("model")} AS model,
       {text_of("finish")} AS finish, {number_attribute("qty")} AS qty, {number_attribute("price")} AS price,
       {text_of("size")} AS size_s, {number_attribute("size")} AS size_n,
       {text_of("weight")} AS weight_s, {number_attribute("weight")} AS weight_n
FROM {STORED_ITEMS}
"""

ITEMS_OF_CLIENT = f"""
SELECT clientid, created, {_CREATED_AT} AS created_at, {text_of("sku")} AS sku,
       {text_of("category")} AS category, {number_attribute("qty")} AS qty, {number_attribute("price")} AS price
FROM {STORED_ITEMS} WHERE clientid = 'chris@example.com'
"""

DECODED_ATTRIBUTES = f"""
SELECT *, if(tag = 'N', {_parse_number("value_text")}, NULL) AS value_number
FROM (
    SELECT clientid, created, attribute.key AS attribute, tag,
           json_extract_string(attribute.value, '$.' || tag) AS value_text
    FROM (SELECT *, unnest(['S', 'N']) AS tag
          FROM (SELECT clientid, created, unnest(map_entries(item::MAP(VARCHAR, JSON))) AS attribute
                FROM {STORED_ITEMS}))
)
WHERE value_text IS NOT NULL
"""

ATTRIBUTES_OF_CLIENT = (
    f"SELECT * FROM ({DECODED_ATTRIBUTES}) WHERE clientid = 'chris@example.com'"
)

ATTRIBUTE_PROFILE = f"""
SELECT attribute, tag, count(*) AS item_count, count(DISTINCT value_text) AS distinct_values,
       count(*) / (SELECT count(*) FROM {STORED_ITEMS}) AS item_share,
       count(*) OVER (PARTITION BY attribute) > 1 AS mixed_type
FROM ({DECODED_ATTRIBUTES}) GROUP BY attribute, tag
"""

PROJECTED_ITEMS = f"""
SELECT created, {text_of("category")} AS category, {text_of("colour")} AS colour FROM {STORED_ITEMS}
"""

ITEMS_FROM_SIZE = f"""
SELECT clientid, created, if(size_n = 12, 'equal', 'greater') AS comparison, size_n,
       {text_of("category")} AS category
FROM (SELECT *, {number_attribute("size")} AS size_n FROM {STORED_ITEMS}) WHERE size_n >= 12
"""

PAGED_KEYS = f"""
SELECT clientid, created, place // 2 + 1 AS page_number, (place % 2 + 1)::INT AS page_position
FROM (SELECT *, row_number() OVER (ORDER BY clientid, created) - 1 AS place FROM {STORED_ITEMS})
"""

PUT_OUTCOMES = f"""
WITH contents AS (
    SELECT *, list_sort(map_entries(try_cast(item AS MAP(VARCHAR, JSON))))::VARCHAR AS content
    FROM {_ENTRIES}
)
SELECT batch_id, put_position, clientid, created,
       CASE WHEN coalesce(clientid, '') = '' OR coalesce(created, '') = '' THEN 'refused'
            WHEN row_number() OVER history = 1 THEN 'inserted'
            WHEN lag(content) OVER history = content THEN 'unchanged'
            ELSE 'replaced' END AS outcome
FROM contents
WINDOW history AS (PARTITION BY clientid, created ORDER BY batch_id, put_position)
"""

REJECTED_ENTRIES = f"""
SELECT batch_id, put_position, 'missing_key' AS refusal
FROM {_ENTRIES} WHERE coalesce(clientid, '') = '' OR coalesce(created, '') = ''
UNION ALL
SELECT batch_id, 0, 'unreadable_file' FROM store_batches WHERE NOT json_valid(body)
"""

CATEGORY_REVENUE = f"""
SELECT date_trunc('month', {_CREATED_AT})::DATE AS order_month, {text_of("category")} AS category,
       count(*) AS item_count, count(DISTINCT clientid) AS client_count,
       sum({number_attribute("qty")}::DOUBLE * {number_attribute("price")}::DOUBLE) AS revenue
FROM {STORED_ITEMS} GROUP BY 1, 2
"""
