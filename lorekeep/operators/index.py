"""Creature lists, the inverted spell index, and reference checks between creatures and catalog.

Terms: an *owner* is a creature record (``name``, ``spells``); the *index* has one row per spell
key with the sorted names of the creatures listing it; the *catalog* is the spells table.
Creature lists are matched to catalog records through ``lower(catalog.name) == key``: only the
catalog side is folded, so a key holding a capital never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.text import index_line


def _no_names():
    return F.array().cast("array<string>")


def owner_spell_pairs(owners: DataFrame, key: str = "name", items: str = "spells") -> DataFrame:
    """One ``(name, spell)`` row per listed spell; a NULL or empty list gives one row with spell NULL."""
    return owners.select(F.col(key).alias("name"), F.explode_outer(items).alias("spell"))


def listed_pairs(owners: DataFrame, key: str = "name", items: str = "spells") -> DataFrame:
    """``(name, spell)`` for every non-NULL listed spell (creatures with none give no row)."""
    return owners.select(F.col(key).alias("name"), F.explode(items).alias("spell")).where(
        F.col("spell").isNotNull()
    )


def invert_pairs(pairs: DataFrame) -> DataFrame:
    """Group pairs by spell: ``spell, creatures`` with names sorted in code-point order.

    ``collect_list`` is aggregated partially on the map side, so a hot key reaches its reducer as
    one partial list per map task. The pair frame stays available for keys too large to hold.
    """
    return pairs.groupBy("spell").agg(F.sort_array(F.collect_list("name")).alias("creatures"))


def spell_index(owners: DataFrame) -> DataFrame:
    """The inverted index of creature records; creatures with no spells gather under a NULL key."""
    return invert_pairs(owner_spell_pairs(owners))


def index_report(index: DataFrame) -> DataFrame:
    """``spell, line``: one printable line per index row."""
    return index.select("spell", index_line(F.col("spell"), F.col("creatures")).alias("line"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct lower-cased catalog names (``key``); NULL names give none."""
    return catalog.select(F.lower("name").alias("key")).where(F.col("key").isNotNull()).distinct()


def unmatched(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``spell`` equals no lower-cased catalog name."""
    keys = catalog_keys(catalog)
    return index.where(F.col("spell").isNotNull()).join(
        keys, F.col("spell") == F.col("key"), "left_anti"
    )


def unmatched_from_lists(owners: DataFrame, catalog: DataFrame, fold_case: bool = False) -> DataFrame:
    """``unmatched`` for the index of creature records, dropping keys the catalog knows before grouping.

    With ``fold_case`` the listed keys are lower-cased too.
    """
    pairs = listed_pairs(owners)
    if fold_case:
        pairs = pairs.select("name", F.lower("spell").alias("spell"))
    return invert_pairs(unmatched(pairs, catalog))


def distinct_listed(owners: DataFrame) -> DataFrame:
    """Distinct non-NULL spell keys listed by any creature (``spell``)."""
    return listed_pairs(owners).select("spell").distinct()


def referenced(catalog: DataFrame, owners: DataFrame) -> DataFrame:
    """Catalog rows whose exact name some creature lists (neither side folded)."""
    return catalog.join(distinct_listed(owners), F.col("name") == F.col("spell"), "left_semi")


def unreferenced(catalog: DataFrame, owners: DataFrame) -> DataFrame:
    """Catalog rows whose lower-cased name no creature lists; NULL names are reported."""
    return catalog.join(distinct_listed(owners), F.lower(F.col("name")) == F.col("spell"), "left_anti")


def attach_owners(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Each hit plus ``creatures``: the index list of its lower-cased name, ``[]`` when none.

    The index holds one row per key, so each hit stays one row.
    """
    lookup = index.select(F.col("spell").alias("_key"), F.col("creatures").alias("_creatures"))
    joined = hits.join(lookup, F.lower(hits["name"]) == F.col("_key"), "left")
    return joined.select(*[hits[c] for c in hits.columns], F.coalesce("_creatures", _no_names()).alias("creatures"))


def attach_owners_from_lists(hits: DataFrame, owners: DataFrame, fold_case: bool = False) -> DataFrame:
    """``attach_owners`` with the index built only for the keys the hits need.

    Creature pairs are narrowed to the hits' lower-cased names before they are grouped, so a
    selective search never aggregates the whole creature table. With ``fold_case`` the listed keys
    are lower-cased too, so one that holds a capital finds its record.
    """
    pairs = owner_spell_pairs(owners)
    if fold_case:
        pairs = pairs.select("name", F.lower("spell").alias("spell"))
    keys = hits.select(F.lower("name").alias("spell")).where(F.col("spell").isNotNull()).distinct()
    return attach_owners(hits, invert_pairs(pairs.join(keys, "spell", "left_semi")))


def owners_of_hits(owners: DataFrame, hits: DataFrame) -> DataFrame:
    """``name, spells`` for each creature row listing some hit: its distinct keys among the hits, sorted."""
    rows = owners.select("name", "spells", F.monotonically_increasing_id().alias("_row"))
    listed = rows.select("_row", "name", F.explode("spells").alias("spell"))
    found = listed.join(catalog_keys(hits), F.col("spell") == F.col("key"), "left_semi")
    return found.groupBy("_row", "name").agg(F.sort_array(F.collect_set("spell")).alias("spells")).drop("_row")


def checked_index(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Index rows plus ``in_catalog``: whether the key is some lower-cased catalog name; NULL for the NULL key."""
    joined = index.join(catalog_keys(catalog), F.col("spell") == F.col("key"), "left")
    known = F.when(F.col("spell").isNotNull(), F.col("key").isNotNull())
    return joined.select("spell", "creatures", known.alias("in_catalog"))


def owner_counts(owners: DataFrame) -> DataFrame:
    """Per spell key: ``owners`` (pairs) and ``distinct_owners`` (distinct names)."""
    return listed_pairs(owners).groupBy("spell").agg(
        F.count(F.lit(1)).alias("owners"), F.countDistinct("name").alias("distinct_owners")
    )


def approx_owner_counts(owners: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per spell key: an estimate of distinct creature names from a mergeable HyperLogLog sketch.

    Sketches start as exact lists for small groups and grow to ``2**lg_k`` buckets (relative
    error about ``1.04 / 2**(lg_k / 2)``), so a hot key costs fixed memory.
    """
    return listed_pairs(owners).groupBy("spell").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).cast("double").alias("distinct_owners")
    )


def owner_spell_counts(owners: DataFrame) -> DataFrame:
    """Per creature name: ``records`` (rows) and ``spells`` (distinct non-NULL keys listed)."""
    exploded = owners.select("name", F.posexplode_outer("spells").alias("pos", "spell"))
    return exploded.groupBy("name").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("records"),
        F.countDistinct("spell").alias("spells"),
    )


def graph_summary(owners: DataFrame) -> DataFrame:
    """Size and skew of the creature → spell graph, as one row.

    Distinct edges carry their multiplicity; each is then seen once from its owner and once from
    its spell, so one aggregation per side and a final one-row aggregation give every figure
    without joining partial results.
    """
    edges = listed_pairs(owners).groupBy("name", "spell").agg(F.count(F.lit(1)).alias("n"))
    sides = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("owner").alias("side"), F.col("name").alias("node")),
                F.struct(F.lit("spell").alias("side"), F.col("spell").alias("node")),
            )
        ).alias("s"),
        "n",
    ).select("s.side", "s.node", "n")
    per_node = sides.groupBy("side", "node").agg(
        F.sum("n").alias("degree"), F.count(F.lit(1)).alias("distinct_degree")
    )
    is_owner = F.col("side") == "owner"
    is_spell = F.col("side") == "spell"
    zero = F.lit(0).cast("long")
    return per_node.agg(
        F.coalesce(F.sum(F.when(is_owner, F.col("degree"))), zero).alias("edges"),
        F.coalesce(F.sum(F.when(is_owner, F.col("distinct_degree"))), zero).alias("distinct_edges"),
        F.count_if(is_owner).alias("owners"),
        F.count_if(is_spell).alias("spells"),
        F.coalesce(F.max(F.when(is_owner, F.col("degree"))), zero).alias("max_out_degree"),
        F.coalesce(F.max(F.when(is_spell, F.col("degree"))), zero).alias("max_in_degree"),
    )


def cooccurrence(owners: DataFrame) -> DataFrame:
    """Unordered pairs of different spells listed together, with the number of creature rows.

    Identical spell sets are counted first, so repeated rows and common lists expand into
    pairs once; pair counts are then summed with map-side partial aggregation.
    """
    sets = owners.select(
        F.array_sort(F.array_distinct(F.filter("spells", lambda s: s.isNotNull()))).alias("s")
    ).where(F.size("s") >= 2)
    weighted = sets.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda a, i: F.transform(
                F.slice("s", i + 2, F.size("s")),
                lambda b: F.struct(a.alias("spell_a"), b.alias("spell_b")),
            ),
        )
    )
    return (
        weighted.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.spell_a").alias("spell_a"), F.col("p.spell_b").alias("spell_b"))
        .agg(F.sum("n").alias("owners"))
    )


def spellbook(owners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per listed spell of each creature, the catalog rows whose lower-cased name equals it."""
    pairs = listed_pairs(owners)
    entries = catalog.select(
        F.lower("name").alias("_key"), F.col("name").alias("spell_name"), "url"
    ).where(F.col("_key").isNotNull())
    return pairs.join(entries, F.col("spell") == F.col("_key"), "left").select(
        F.col("name").alias("creature"), "spell", "spell_name", "url"
    )
