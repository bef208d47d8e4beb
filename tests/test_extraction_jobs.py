from lorekeep.operators.html_tree import _Builder, parse_html, text_of, to_html
from lorekeep.plans import catalog_jobs, crawl_jobs
from lorekeep.sources.parted import PartedTable
from lorekeep.sources.schemas import CATALOG
from tests.pages import GRIMOIRE, crawl_tables

SALT = GRIMOIRE + "SpellDisplay.aspx?ItemName=Salt%20Ward"
IMP = GRIMOIRE + "SpellDisplay.aspx?ItemName=Imp%27s%20Word"


def test_tree_rules():
    root = parse_html("<p>a<p>b</div>c</p>d<br></br>e &amp; f<!-- x --><script>if (a < b) '</p>'</script>")
    assert text_of(root) == "abcde & f"
    assert to_html(parse_html("<p>x<b>y</p>")) == "<p>x<b>y</b></p>"


def test_tree_does_not_depend_on_lines():
    """Pages need no count of lines; an invented one with breaks inside tags, comments and declarations reads the same."""
    page = "<!DOCTYPE{0}html>{0}<!--{0}c{0}--><p{0}id='a'{0}>b &amp; c{0}</p{0}><![if x]>d<?e{0}?>"
    trees = [parse_html(page.format(gap)) for gap in ("\n", " ")]
    assert to_html(trees[0]).replace("\n", " ") == to_html(trees[1])
    assert text_of(trees[0]).split() == ["b", "&", "c", "d"]
    builder = _Builder()
    builder.feed("one<br>\ntwo<br>\n")
    assert builder.getpos() == (1, 0)


def test_build_catalog_from_pages(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = catalog_jobs.build_catalog_from_pages(spark, data, f"{scratch}/out").collect()
    got = sorted((r["url"], r["name"], tuple(r["levels"]), r["casting_time"], tuple(r["components"]),
                  r["spell_resistance"], r["description"]) for r in rows)
    salt = (SALT, "Salt Ward", ("wizard 5", "bard 4"), "1 round", ("V", "M (salt", "iron)"), "no", "Wards a")
    blank = (SALT, "Blank Rite", (), "", (), "False", "")
    imp = (IMP, "Imp's Word", ("witch",), "", ("",), "False", "")
    # The salt page is linked twice, so its records repeat; the missing target gives nothing.
    assert got == sorted([salt, salt, blank, blank, imp])


def test_build_owners_from_pages(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = crawl_jobs.build_owners_from_pages(spark, data, f"{scratch}/out").collect()
    assert sorted((r["name"], tuple(r["spells"])) for r in rows) == [
        ("Ash Imp", ("ember word", "Ember Word", "kept")),
        ("Ash Imp", ("ember word", "Ember Word", "kept")),
    ]


def test_wiki_catalog_scrape(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = catalog_jobs.wiki_catalog_scrape(spark, data).collect()
    assert [(r["name"], list(r["components"]), r["url"]) for r in rows] == [
        ("Alpha Spell ", ["V", "S", "M/DF"], "https://spellwiki.example.com/spells/a/")
    ]


def test_soft_error_pages(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = crawl_jobs.soft_error_pages(spark, data).collect()
    assert sorted(r["url"] for r in rows) == [
        "https://bestiary.example.net/monsters/ash%20imp/",
        "https://bestiary.example.net/monsters/lost/",
    ]


def test_unfetched_list_links(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = crawl_jobs.unfetched_list_links(spark, data).collect()
    got = sorted((r["list_url"].split("/")[2], r["pos"], r["target"]) for r in rows)
    assert got == [
        ("grimoire.example.org", 3, GRIMOIRE + "SpellDisplay.aspx?ItemName=Missing"),
        ("spellwiki.example.com", 1, "https://spellwiki.example.com/spells/none/"),
    ]


def test_refresh_replaces_page_rows_and_is_idempotent(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    table = PartedTable(spark, f"{scratch}/table", CATALOG, "url")
    stored = spark.createDataFrame(
        [("Stale", [], "", [], "False", "", SALT), ("Keep", None, None, None, None, None, None),
         ("Other", ["x 1"], "", [], "no", "", "https://elsewhere/1")],
        CATALOG,
    )
    table.replace(stored)
    first = catalog_jobs.refresh_catalog(table, spark.read.parquet(f"{data}/spell_pages.parquet"))
    names = sorted(r["name"] for r in first.collect())
    assert names == ["Blank Rite", "Imp's Word", "Keep", "Other", "Salt Ward"]
    again = catalog_jobs.refresh_catalog(table, spark.read.parquet(f"{data}/spell_pages.parquet"))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_pruned_pages_drop_marked_paragraphs(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = crawl_jobs.pruned_creature_pages(spark, data, f"{scratch}/out").collect()
    html = [r["html"] for r in rows if r["url"].endswith("ash%20imp/") and "Ash Imp" in r["html"]][0]
    assert "dropped" not in html and "kept" in html


def test_followed_catalog_links(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    rows = crawl_jobs.followed_catalog_links(spark, data).collect()
    got = sorted((r["pos"], r["target"], r["target_fetched_at"] is not None) for r in rows)
    assert got == [
        (0, SALT, True),
        (1, IMP, True),
        (2, SALT, True),
        (3, GRIMOIRE + "SpellDisplay.aspx?ItemName=Missing", False),
    ]
    assert {r["target_fetched_at"].day for r in rows if r["target"] == SALT} == {5}


def test_page_titles(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    titles = {(r["source"], r["url"]): r["title"] for r in crawl_jobs.page_titles(spark, data).collect()}
    assert titles[("creature_pages", "https://bestiary.example.net/monsters/ash%20imp/")] == "Ash Imp"
    assert titles[("spell_pages", "https://spellwiki.example.com/spells/a/")] == "Alpha Spell"
    assert titles[("spell_pages", SALT)] == "Salt Ward"
    assert titles[("list_pages", GRIMOIRE + "Spells.aspx?Class=All")] is None


def test_unclosed_blocks_nest_and_both_count():
    from lorekeep.operators.extract import catalog_records

    # Made-up page whose first record block is never closed, so the second nests inside it.
    page = (
        '<span id="ctl00_MainContent_DataListTypes_ctl00"><h1 class="title">Outer</h1>'
        "<b>Casting Time</b> 1 round<br>"
        '<span id="ctl00_MainContent_DataListTypes_ctl01"><h1 class="title">Inner</h1>'
        "<b>Casting Time</b> 2 rounds</span>"
    )
    records = catalog_records(parse_html(page))
    assert [(r[0], r[1], r[3]) for r in records] == [(0, "Outer", "1 round"), (1, "Inner", "2 rounds")]


def test_label_without_text_after_it_takes_the_default():
    from lorekeep.operators.extract import catalog_records

    page = '<span id="ctl00_MainContent_DataListTypes_ctl00"><h1 class="title">X</h1><b>Level</b><br></span>'
    assert catalog_records(parse_html(page))[0][2] == []
