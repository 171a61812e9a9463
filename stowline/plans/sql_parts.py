"""SQL fragments shared by the DuckDB reference queries."""

QUANTITY = """
CASE WHEN regexp_full_match(quantity, ' *-?[0-9]+ *') THEN try_cast(quantity AS SMALLINT) END"""

UNIT_PRICE = r"""
CASE WHEN regexp_full_match(unitprice, ' *-?[0-9]{1,8}(\.[0-9]{1,2})? *')
     THEN try_cast(unitprice AS DECIMAL(10, 2)) END"""

DISCOUNT = r"""
CASE WHEN regexp_full_match(discount, ' *-?[0-9]{1,2}(\.[0-9]{1,2})? *')
     THEN try_cast(discount AS DECIMAL(4, 2)) END"""

PHONE_IN_TEXT = r"'\+?[0-9]{0,3} ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}'"

CUSTOMER_COLUMNS = (
    "customerid",
    "companyname",
    "contactname",
    "contacttitle",
    "address",
    "city",
    "region",
    "postalcode",
    "country",
    "phone",
    "fax",
)

SAMPLES_WITH_USAGE = """(
SELECT *,
       CASE WHEN instance_id <> '' AND mem_total > 0 AND mem_available BETWEEN 0 AND mem_total
            THEN trunc((mem_total::DOUBLE - mem_available) / mem_total * 100)::INT END AS usage
FROM memory_samples)"""

REVIEW_DATE = r"""
CASE WHEN regexp_full_match(review_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
     THEN try_strptime(regexp_replace(review_date, '([0-9]{2})$', '20\1'), '%m/%d/%Y')::DATE END"""


def is_phone(column: str) -> str:
    """Return a SQL predicate that checks whether the entire value is a phone number."""
    return f"""(regexp_full_match({column}, '[0-9 +().-]*')
        AND length(regexp_replace({column}, '[^0-9]', '', 'g')) >= 7
        AND regexp_replace({column}, '[0-9]', '9', 'g') NOT IN ('99999-999', '9999-99-99'))"""


def count_phones(column: str) -> str:
    """Return a SQL expression that counts the phone numbers in a text column."""
    return f"coalesce(len(regexp_extract_all({column}, {PHONE_IN_TEXT})), 0)"


def redacted_text(column: str) -> str:
    """Return a SQL expression that masks the phone numbers in a text column."""
    return f"regexp_replace({column}, {PHONE_IN_TEXT}, '******', 'g')"
