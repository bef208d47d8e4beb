"""Small hand-built inputs, with awkward rows, used by the unit tests."""

from lorekeep.sources.schemas import CATALOG, OWNERS

# Seven invented catalog records covering the facet rules.
CATALOG_ROWS = [
    ("Ember Word", ["wizard 1", "sorcerer 1"], "1 standard action", ["V"], "no",
     'A spark of fire, (briefly) "bright".', "https://example.com/item/1"),
    ("Mend Flesh", ["cleric 2", "druid 3"], "1 round", ["V", "S"], "no",
     "Heals wounds; no fire; no frost", "https://example.com/item/2"),
    ("Call Beast IV", ["druid 4", "wizard 4"], "10 minutes", ["V", "S", "M/DF"], "no",
     "Calls a beast.", "https://example.com/item/3"),
    ("Salt Ward", ["wizard 5"], "1 standard action", ["V", "M (salt", "iron)"], "no",
     "Wards a door.", "https://example.com/item/4"),
    ("Blank Rite", [], "", [], "False", "", "https://example.com/item/5"),
    ("Twin Echo", ["bard 2", "bard 3"], "1 swift action", ["V", "V"], "no",
     "Echoes twice.", "https://example.com/item/6"),
    ("Odd Sign", ["sorcerer/wizard 3", "witch"], "1 round", ["S"], "no",
     "Line one\nfire", "https://example.com/item/7"),
]

# Extra rows with NULLs and odd shapes, as the wiki scraper leaves them.
ODD_CATALOG_ROWS = [
    ("Null Bits\n", None, None, None, None, None, "https://example.com/item/8"),
    (None, ["wizard 99999999999", "  wizard 2", "Wizard +3", "wizard 3;"], "1 round", ["v", "V "], "no",
     "x", None),
]

OWNER_ROWS = [
    ("Ash Imp", ["ember word", "mend flesh"]),
    ("Bog Hag (Elder)", ["mend flesh", "call beast IV"]),
    ("Stone-Ox, Half-Wild +1", ["hedge edge", "blind/deaf"]),
    ("Moth", []),
    ("Wisp", None),
]


def catalog(spark, odd=False):
    rows = CATALOG_ROWS + (ODD_CATALOG_ROWS if odd else [])
    return spark.createDataFrame(rows, CATALOG)


def owners(spark):
    return spark.createDataFrame(OWNER_ROWS, OWNERS)


def numbers_of(df):
    """Catalog row numbers (from the url) of a frame of catalog rows, sorted."""
    return sorted(int(r["url"].rsplit("/", 1)[1]) for r in df.select("url").collect() if r["url"])
