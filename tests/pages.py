"""Invented HTML pages and page tables for extraction tests (all content is made up)."""

import datetime as dt

from lorekeep.sources.schemas import PAGE_FETCH, SITE_LINK

GRIMOIRE = "https://grimoire.example.org/"

CATALOG_LIST = """<html><body><!-- <span id="x_LabelName"><a href="Hidden">h</a></span> -->
<span id="r1_LabelName"><a href="SpellDisplay.aspx?ItemName=Salt Ward">Salt Ward</a></span>
<span id="r2_LabelName"><a href="SpellDisplay.aspx?ItemName=Imp's Word">w</a><a>no href</a></span>
<span id="r3_LabelName"><a href="SpellDisplay.aspx?ItemName=Salt Ward">again</a></span>
<span id="LabelName_x"><a href="/no">no</a></span>
<span id="r4_LabelName"><a href="SpellDisplay.aspx?ItemName=Missing">m</a></span>
</body></html>"""

ITEM_PAGE = """<span id="ctl00_MainContent_DataListTypes_ctl00"><h1 class="title"> Salt Ward </h1>
<b>Level</b> wizard 5, bard 4<br><b>Casting Time</b> 1 round<br>
<b>Components</b> V, M (salt, iron)<br><b>Spell Resistance</b> no
<h3>Description</h3>Wards a <i>door</i> for a day.</span>
<span id="ctl00_MainContent_DataListTypes_ctl01"><h1 class="title">Blank Rite</h1></span>
<span id="ctl00_MainContent_DataListTypes_ctl02">No heading.</span>"""

OLD_ITEM_PAGE = """<span id="ctl00_MainContent_DataListTypes_ctl00"><h1 class="title">Old Ward</h1></span>"""

IMP_PAGE = """<span id="ctl00_MainContent_DataListTypes_ctl00"><h1 class="title">Imp&#39;s Word</h1>
<b>Level</b> witch<br><b>Components</b> <br></span>"""

BESTIARY_LIST = """<table><tbody><tr><td><h3><a href="/top">A</a></h3><a name="a">a</a>
<a href="https://bestiary.example.net/monsters/ash imp/">Imp</a><sup><a href="/note">1</a></sup></td>
<td><a href="https://bestiary.example.net/monsters/ash imp/">Imp again</a></td></tr>
<tr><td><a href="https://bestiary.example.net/monsters/lost/">Lost</a></td></tr></tbody></table>
<table><tbody><tr><td><a href="/second-table">x</a></td></tr></tbody></table>"""

OWNER_PAGE = """<h1>Ash Imp</h1>
<p><a class="spell">ember word</a><a class="x spell">Ember Word</a>
<a class="spell">ember word</a><a>plain</a></p>
<p>SPECIAL ABILITIES</p><p><a class="spell">dropped</a></p>
<div><p><a class="spell">kept</a></p></div>"""

SOFT_ERROR_PAGE = """<h1>Nothing here</h1><article id="post-404"><p>gone</p></article>"""
COMMENTED_ERROR_PAGE = """<h1>Real</h1><!-- <article id="post-404"></article> -->
<script>var x = '<article id="post-404">';</script><p><a class="spell">kept</a></p>"""

WIKI_LIST = """<ul><li class="page new parent"><a href="https://spellwiki.example.com/spells/a/">A</a>
<a href="https://spellwiki.example.com/spells/a/#talk">talk</a></li>
<li class="page new parent">no link</li>
<li class="page"><a href="https://spellwiki.example.com/spells/b/">B</a></li>
<li class="page new parent"><a href="https://spellwiki.example.com/spells/none/">N</a></li></ul>"""

WIKI_PAGE = """<html><body><h1>Alpha Spell </h1><p><b>School</b> x; <b>Level</b> witch 2</p>
<p><b>Components</b> V, S, M/DF </p></body></html>"""


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def write_tables(spark, folder, tables):
    schemas = {"spell_pages": PAGE_FETCH, "creature_pages": PAGE_FETCH, "list_pages": PAGE_FETCH, "site_links": SITE_LINK}
    for name, rows in tables.items():
        schema = schemas.get(name)
        df = spark.createDataFrame(rows, schema) if schema else rows
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def crawl_tables(spark, folder):
    salt = GRIMOIRE + "SpellDisplay.aspx?ItemName=Salt%20Ward"
    imp = GRIMOIRE + "SpellDisplay.aspx?ItemName=Imp%27s%20Word"
    catalog_list = GRIMOIRE + "Spells.aspx?Class=All"
    bestiary_list = "https://bestiary.example.net/bestiary/a/"
    wiki_list = "https://spellwiki.example.com/all-spells/x/"
    imp_page = "https://bestiary.example.net/monsters/ash%20imp/"
    return write_tables(
        spark,
        folder,
        {
            "list_pages": [
                (catalog_list, at(2), 200, CATALOG_LIST),
                (catalog_list, at(2), 200, CATALOG_LIST),  # a copy of the same fetch
                (catalog_list, at(3), 503, "<span id='z_LabelName'><a href='Error'>e</a></span>"),
                (bestiary_list, at(2), 200, BESTIARY_LIST),
                (wiki_list, at(2), 200, WIKI_LIST),
            ],
            "spell_pages": [
                (salt, at(1), 200, OLD_ITEM_PAGE),
                (salt, at(5), 200, ITEM_PAGE),
                (salt, at(6), 503, "<h1>error</h1>"),
                (imp, at(4), 200, IMP_PAGE),
                (imp, at(4), 200, IMP_PAGE),
                ("https://spellwiki.example.com/spells/a/", at(3), 200, WIKI_PAGE),
            ],
            "creature_pages": [
                (imp_page, at(3), 200, OWNER_PAGE),
                (imp_page, at(1), 200, SOFT_ERROR_PAGE),
                ("https://bestiary.example.net/monsters/lost/", at(3), 200, SOFT_ERROR_PAGE),
                ("https://bestiary.example.net/monsters/lost/", at(3), 200, SOFT_ERROR_PAGE),
                ("https://bestiary.example.net/monsters/real/", at(3), 200, COMMENTED_ERROR_PAGE),
            ],
        },
    )
