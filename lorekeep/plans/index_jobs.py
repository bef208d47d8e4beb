"""Jobs over creature records: the spell index, its report, reference checks and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import index as ix
from lorekeep.operators.positions import ranked_top
from lorekeep.operators.spelling import nearest_names
from lorekeep.plans.catalog_jobs import trim_outer
from lorekeep.session import fresh_path
from lorekeep.sources.json_io import read_json_lines, write_json_lines
from lorekeep.sources.schemas import INDEX
from lorekeep.sources.tables import read_table


def _creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creatures")


def _spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spells")


def build_spell_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invert creature records into the spell index, store it as JSON Lines with a report.

    Writes ``out_dir/index`` (failing if it exists) and ``out_dir/report`` (one text line per
    index row), then returns the stored index read back with its declared schema.
    """
    out_dir = out_dir or fresh_path(spark, "spell_index")
    index = ix.spell_index(_creatures(spark, data_dir))
    write_json_lines(index, f"{out_dir}/index")
    stored = read_json_lines(spark, f"{out_dir}/index", INDEX)
    ix.index_report(stored).select("line").write.mode("error").text(f"{out_dir}/report")
    return stored


def load_index_json_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the spell index through a JSON Lines folder and the line reader."""
    out_dir = out_dir or fresh_path(spark, "index_json_lines")
    write_json_lines(ix.spell_index(_creatures(spark, data_dir)), out_dir)
    return read_json_lines(spark, out_dir, INDEX)


def owner_spell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (creature, spell) pair per listed spell; creatures with none keep one NULL pair."""
    return ix.owner_spell_pairs(_creatures(spark, data_dir))


def index_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per spell index row."""
    return ix.index_report(ix.spell_index(_creatures(spark, data_dir)))


def check_unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows whose key names no lower-cased catalog name; every row, not a preview."""
    return ix.unmatched_from_lists(_creatures(spark, data_dir), _spells(spark, data_dir))


def unmatched_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` unmatched keys in code-point order, with a 1-based rank."""
    rows = check_unmatched_references(spark, data_dir)
    return ranked_top(rows, [F.col("spell")], n).select("rank", "spell", "creatures")


def unmatched_references_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check with case folded on both sides."""
    return ix.unmatched_from_lists(_creatures(spark, data_dir), _spells(spark, data_dir), fold_case=True)


def suggest_reference_repairs(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """For each listed spell that the catalog lacks, the catalog names spelled most like it.

    Letter case and outer white space don't count, so distance 0 is a reference that only they keep
    from its record. A spell without a name within ``limit`` edits has one row with NULLs.
    """
    plain = lambda column: trim_outer(F.lower(column))
    catalog = _spells(spark, data_dir)
    keys = ix.unmatched(ix.distinct_listed(_creatures(spark, data_dir)), catalog).withColumn("text", plain("spell"))
    near = nearest_names(keys, catalog.select(plain("name").alias("name")), limit)
    return keys.join(near, "text", "left").select("spell", F.col("name").alias("suggestion"), "distance")


def referenced_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records whose exact name some creature lists."""
    return ix.referenced(_spells(spark, data_dir), _creatures(spark, data_dir))


def unreferenced_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records whose lower-cased name no creature lists."""
    return ix.unreferenced(_spells(spark, data_dir), _creatures(spark, data_dir))


def owner_counts_per_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spell key, creature records listing it and distinct creature names."""
    return ix.owner_counts(_creatures(spark, data_dir))


def approx_distinct_owners_per_spell(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per spell key, an estimate of distinct creature names, for very large creature tables."""
    return ix.approx_owner_counts(_creatures(spark, data_dir), lg_k)


def top_spells_by_owners(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` spell keys listed by the most creature records."""
    counts = ix.owner_counts(_creatures(spark, data_dir))
    top = ranked_top(counts, [F.col("owners").desc(), F.col("spell").asc()], n)
    return top.select("rank", "spell", "owners")


def owner_spell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creature name, its records and the distinct spells they list together."""
    return ix.owner_spell_counts(_creatures(spark, data_dir))


def creature_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and skew figures of the creature → spell graph."""
    return ix.graph_summary(_creatures(spark, data_dir))


def spell_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of spells listed together, with the number of creature rows listing both."""
    return ix.cooccurrence(_creatures(spark, data_dir))


def creature_spellbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each creature's listed spell, the matching catalog records (or one NULL match)."""
    return ix.spellbook(_creatures(spark, data_dir), _spells(spark, data_dir))


# Reference SQL over tables registered as views under their own names.

_PAIRS_SQL = """
    SELECT name, unnest(CASE WHEN spells IS NULL OR len(spells) = 0
                             THEN [NULL::VARCHAR] ELSE spells END) AS spell
    FROM creatures
"""

_LISTED_SQL = """
    SELECT name, spell FROM (SELECT name, unnest(spells) AS spell FROM creatures)
    WHERE spell IS NOT NULL
"""

_INDEX_SQL = f"SELECT spell, list_sort(list(name)) AS creatures FROM ({_PAIRS_SQL}) GROUP BY spell"

SPELL_INDEX_SQL = _INDEX_SQL

OWNER_SPELL_PAIRS_SQL = _PAIRS_SQL

INDEX_REPORT_LINES_SQL = f"""
SELECT spell,
       'Spell : ' || coalesce(spell, 'null') || '  Creatures : '
       || coalesce(array_to_string(list_transform(creatures, lambda c: c || '; '), ''), '') AS line
FROM ({_INDEX_SQL})
"""

_CATALOG_KEYS_SQL = "SELECT lower(name) FROM spells WHERE name IS NOT NULL"

UNMATCHED_REFERENCES_SQL = f"""
SELECT spell, creatures FROM ({_INDEX_SQL})
WHERE spell IS NOT NULL AND spell NOT IN ({_CATALOG_KEYS_SQL})
"""

UNMATCHED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spell) AS INTEGER) AS rank, spell, creatures
FROM ({UNMATCHED_REFERENCES_SQL}) ORDER BY spell LIMIT 20
"""

UNMATCHED_FOLDED_SQL = f"""
SELECT spell, list_sort(list(name)) AS creatures
FROM (SELECT name, lower(spell) AS spell FROM ({_LISTED_SQL}))
WHERE spell NOT IN ({_CATALOG_KEYS_SQL})
GROUP BY spell
"""

REFERENCED_SPELLS_SQL = f"SELECT * FROM spells WHERE name IN (SELECT spell FROM ({_LISTED_SQL}))"

UNREFERENCED_SPELLS_SQL = f"""
SELECT * FROM spells WHERE NOT coalesce(lower(name) IN (SELECT spell FROM ({_LISTED_SQL})), false)
"""

OWNER_COUNTS_SQL = f"""
SELECT spell, count(*) AS owners, count(DISTINCT name) AS distinct_owners
FROM ({_LISTED_SQL}) GROUP BY spell
"""

TOP_SPELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY owners DESC, spell) AS INTEGER) AS rank, spell, owners
FROM ({OWNER_COUNTS_SQL}) ORDER BY owners DESC, spell LIMIT 100
"""

OWNER_SPELL_COUNTS_SQL = f"""
SELECT r.name, r.records, coalesce(d.spells, 0) AS spells
FROM (SELECT name, count(*) AS records FROM creatures GROUP BY name) r
LEFT JOIN (SELECT name, count(DISTINCT spell) AS spells FROM ({_LISTED_SQL}) GROUP BY name) d
  ON r.name = d.name
"""

GRAPH_SUMMARY_SQL = f"""
WITH e AS ({_LISTED_SQL}),
     o AS (SELECT name, count(*) AS d FROM e GROUP BY name),
     s AS (SELECT spell, count(*) AS d FROM e GROUP BY spell)
SELECT (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT name, spell FROM e)) AS distinct_edges,
       (SELECT count(*) FROM o) AS owners,
       (SELECT count(*) FROM s) AS spells,
       (SELECT coalesce(max(d), 0) FROM o) AS max_out_degree,
       (SELECT coalesce(max(d), 0) FROM s) AS max_in_degree
"""

COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, spells FROM creatures),
     e AS (SELECT DISTINCT rid, x FROM (SELECT rid, unnest(spells) AS x FROM r) WHERE x IS NOT NULL)
SELECT a.x AS spell_a, b.x AS spell_b, count(*) AS owners
FROM e a JOIN e b ON a.rid = b.rid AND a.x < b.x
GROUP BY a.x, b.x
"""

SPELLBOOK_SQL = f"""
SELECT p.name AS creature, p.spell, c.name AS spell_name, c.url
FROM ({_LISTED_SQL}) p LEFT JOIN spells c ON lower(c.name) = p.spell
"""
