"""Declared schemas of every table the jobs read or write. Nothing is inferred at read time."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRINGS = ArrayType(StringType())

# A catalog record, as the catalog scraper writes it.
CATALOG = StructType(
    [
        StructField("name", StringType()),
        StructField("levels", STRINGS),
        StructField("casting_time", StringType()),
        StructField("components", STRINGS),
        StructField("spell_resistance", StringType()),
        StructField("description", StringType()),
        StructField("url", StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# A creature record: its name and the spell keys it lists.
OWNERS = StructType([StructField("name", StringType()), StructField("spells", STRINGS)])

# The inverted index: one row per spell key with the creatures listing it.
INDEX = StructType([StructField("spell", StringType()), StructField("creatures", STRINGS)])

# One fetch of one page.
PAGE_FETCH = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("html", StringType()),
    ]
)

# One link read from a crawled page.
SITE_LINK = StructType(
    [
        StructField("url", StringType()),
        StructField("pos", IntegerType()),
        StructField("href", StringType()),
        StructField("found_at", TimestampType()),
    ]
)

# Saved search criteria.
SEARCH = StructType(
    [
        StructField("search_id", LongType()),
        StructField("asked_at", TimestampType()),
        StructField("name_text", StringType()),
        StructField("min_level", IntegerType()),
        StructField("max_level", IntegerType()),
        StructField("components", STRINGS),
        StructField("classes", STRINGS),
        StructField("class_logic", StringType()),
        StructField("keywords", STRINGS),
    ]
)

RANKS = StructType([StructField("node", StringType()), StructField("rank", DoubleType())])

VALIDATION_EXTRA = [StructField("problems", STRINGS), StructField("valid", BooleanType())]

TABLES = {
    "spells": CATALOG,
    "creatures": OWNERS,
    "spell_pages": PAGE_FETCH,
    "creature_pages": PAGE_FETCH,
    "list_pages": PAGE_FETCH,
    "site_links": SITE_LINK,
    "searches": SEARCH,
}

# Columns a record cannot lack.
REQUIRED = {
    "spells": ("name", "url"),
    "creatures": ("name",),
    "spell_pages": ("url", "fetched_at", "status", "html"),
    "creature_pages": ("url", "fetched_at", "status", "html"),
    "list_pages": ("url", "fetched_at", "status", "html"),
    "site_links": ("url", "pos", "found_at"),
    "searches": ("search_id", "asked_at"),
}
