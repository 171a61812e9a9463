"""Schema of the product review export."""

COLUMNS = (
    "num",
    "market_place",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
    "sentiment_grcry",
)

FILE_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'num' else 'string'}" for name in COLUMNS
)

# Sentiment labels. The misspelling matches the source data.
POSITIVE = "positive"
NEGATIVE = "negaitve"
