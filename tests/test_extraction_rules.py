"""Extraction rules on hand-made pages (all content is made up), one page for each awkward case."""

from lorekeep.operators import extract as x
from lorekeep.operators.html_tree import parse_html, text_of, to_html
from lorekeep.plans import catalog_jobs, crawl_jobs
from tests.pages import GRIMOIRE, at, write_tables

BLOCK = '<span id="ctl00_MainContent_DataListTypes_ctl00">{}</span>'


def test_label_with_tags_inside_is_found():
    page = BLOCK.format("<h1 class='title'>Ward</h1><b>Casting <i>Time</i></b> 1 round<br><b><u>Level</u></b> witch 1, bard 2")
    _, name, levels, casting_time, *_ = x.catalog_records(parse_html(page))[0]
    assert (name, levels, casting_time) == ("Ward", ["witch 1", "bard 2"], "1 round")


def test_block_whose_heading_is_no_title_has_no_name():
    records = x.catalog_records(parse_html(BLOCK.format("<h1>Ward</h1><b>Level</b> witch 1") + BLOCK.format("no heading")))
    assert [(r[1], r[2]) for r in records] == [(None, ["witch 1"])]


def test_pages_without_heading_give_nameless_records():
    page = parse_html("<p><a class='spell'>ward</a><a class='spell other'>Ward</a><a class='spell'>ward</a></p>")
    assert x.owner_record(page) == (None, ["ward", "Ward"])
    assert x.wiki_record(parse_html("<b>Components</b> V, S")) == (None, ["V", "S"])


def test_white_space_in_names_stays():
    assert x.owner_record(parse_html("<h1>  <b>Ash</b>  \n <i>Imp</i> </h1>"))[0] == "  Ash  \n Imp "


def test_anchor_in_nested_containers_counts_once():
    nested = "<span id='a_LabelName'><span id='b_LabelName'><a href='1'>x</a></span><a href='2'>y</a><a href='1'>x</a></span><a href='3'>z</a>"
    assert x.links_in_containers(parse_html(nested), "span", r"LabelName$") == ["1", "2", "1"]
    unclosed = "<table><tbody><tr><td><a href='1'>x</a><td><a href='2'>y</a><tr><td><a href='3'>z</a></table><a href='4'>w</a>"
    assert x.table_links(parse_html(unclosed)) == ["1", "2", "3"]


def test_thousands_of_unclosed_tags():
    page = "<![unknown[ section]><h1>Deep</h1>" + "<p><b>x</i>" * 5_000 + "<sup>gone</sup><span id='SPECIAL ABILITIES'></span>" + "<p>after</p>" * 5_000
    root = x.prune_after_marker(x.prune(parse_html(page)))
    assert text_of(root) == "Deep" + "x" * 5_000
    assert to_html(root).count("</b>") == 5_000


def test_nameless_records_are_stored_and_read_back(spark, scratch):
    spell, creature = GRIMOIRE + "x", "https://bestiary.example.net/monsters/x/"
    lists = [
        (GRIMOIRE + "Spells.aspx", at(1), 200, "<span id='LabelName'><a href='x'>x</a></span>"),
        ("https://bestiary.example.net/bestiary/a/", at(1), 200, f"<table><tbody><tr><td><a href='{creature}'>x</a></table>"),
    ]
    pages = {"list_pages": lists, "spell_pages": [(spell, at(1), 200, BLOCK.format("<h1>Ward</h1>"))], "creature_pages": [(creature, at(1), 200, "<a class='spell'>ward</a>")]}
    data = write_tables(spark, f"{scratch}/data", pages)
    assert [tuple(r) for r in catalog_jobs.build_catalog_from_pages(spark, data, f"{scratch}/c").collect()] == [(None, [], "", [], "False", "", spell)]
    assert [tuple(r) for r in crawl_jobs.build_owners_from_pages(spark, data, f"{scratch}/o").collect()] == [(None, ["ward"])]


def test_marker_id_written_with_a_reference(spark, scratch):
    error = "<article id='post&#45;404'>gone</article>"
    data = write_tables(spark, f"{scratch}/data", {"creature_pages": [("u", at(1), 200, error), ("u", at(1), 200, error), ("u", at(2), 404, error), ("v", at(1), 200, "post-404")]})
    assert [tuple(r) for r in crawl_jobs.soft_error_pages(spark, data).collect()] == [("u", at(1))]
