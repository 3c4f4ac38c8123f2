"""Page readers on made-up pages built from known rows, and on malformed ones."""

import datetime as dt
import html

import pytest

from inningflow.sources.boxscore_pages import accepted, parse_pages, rejected
from inningflow.sources.odds_feed import with_events
from inningflow.sources.tables import read_table
from inningflow.functions.markup import Element, Scan, text
from inningflow.functions.numbers import text_int

NOW = dt.datetime(2026, 5, 1, 18)
COLUMNS = ["away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]


def score_page(teams, records, scores, innings):
    """A page with the given values; `innings` holds the cells of the away and the home row."""
    parts = [f'<h2 class="x ScoreCell__TeamName">{html.escape(t)}</h2>' for t in teams]
    parts += [f'<div class="Gamestrip__Record">{r}</div>' for r in records]
    parts += [f'<div class="Gamestrip__Score">{s}<svg></svg></div>' for s in scores]
    if innings:
        head = "".join(f"<th>{h}</th>" for h in ["", *range(1, len(innings[0]) + 1), "R", "H", "E"])
        body = "".join("<tr><td>T</td>" + "".join(f"<td>{c}</td>" for c in row) + "<td>9</td></tr>" for row in innings)
        parts.append(f'<table class="Table Table--align-center"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>')
    return "<html><body>" + "\n".join(parts) + "</body></html>"


def read(spark, pages):
    rows = [(i, i, NOW.date(), NOW, page) for i, page in enumerate(pages)]
    parsed = parse_pages(spark.createDataFrame(rows, "page_id long, game_id long, requested_date date, fetched_at timestamp, html string"))
    found = {r.page_id: tuple(r[c] for c in COLUMNS) for r in accepted(parsed).collect()}
    assert {r.page_id for r in rejected(parsed).collect()} == set(range(len(pages))) - set(found)
    return [found.get(i) for i in range(len(pages))]


def test_built_box_scores_come_back(spark):
    pages = [
        score_page(["Port Owls", "A & B"], ["7-12, 3-4 Away", "9-1, 5-0 Home"], [4, 2], [[1, 0, 3], [0, 2, "X"]]),
        score_page(["Port Owls", "Bay Rays"], ["0-0, 0-0 Away"], [], None),
        score_page(["Port Owls", "Bay Rays"], ["1-0", "0-1"], [1, 0], [["-", ""], ["", ""]]),
        score_page(["Port Owls"], [], [], None),
    ]
    assert read(spark, pages) == [
        ("Port Owls", "A & B", "7-12", "9-1", 4, 2, 1, 0),
        ("Port Owls", "Bay Rays", "0-0", "", None, None, 0, 0),
        ("Port Owls", "Bay Rays", "1-0", "0-1", 1, 0, 0, 0),
        None,
    ]


def test_untidy_markup(spark):
    good = score_page(["San Owls", "Bay Rays"], ["7-12", "9-1"], [4, 2], [[1, 0], [0, 2]])
    expected = ("San Owls", "Bay Rays", "7-12", "9-1", 4, 2, 1, 0)
    pages = [
        good.replace("San Owls", "San Jos&eacute; &#8211; &#x41;"),
        good.replace("<body>", '<body><!-- <h2 class="ScoreCell__TeamName">Old</h2> -->'),
        good.replace(">4<svg></svg>", "><div class='icon'></div>4<div>&nbsp;</div>"),
        good.replace('"x ScoreCell__TeamName"', "ScoreCell__TeamName").replace('"Gamestrip__Score"', "Gamestrip__Score"),
    ]
    assert read(spark, pages) == [("San José – A", *expected[1:]), expected, expected, expected]


def test_nested_markup(spark):
    good = score_page(["San Owls", "Bay Rays"], ["7-12", "9-1"], [4, 2], [[1, 0], [0, 2]])
    expected = ("San Owls", "Bay Rays", "7-12", "9-1", 4, 2, 1, 0)
    pages = [
        good.replace(">4<", "><div><div><div></div>4</div></div><"),
        good.replace("<h2 class", '<h2 title="a>b" data-class=\'class="c"\' class').replace("<td>", "<td a='>' b><div><div></div></div>"),
        good.replace(">7-12<", "><div>7-<div>1</div></div>2<").replace("<table", "<script>'<table class=\"Table Table--align-center\">'</script><table"),
        good.replace("</tbody></table>", ""),
    ]
    assert read(spark, pages) == [expected] * len(pages)


def test_scans_find_nested_and_unclosed_elements():
    scan = Scan(Element("div", "x"), Element("p", classes="a b"))
    page = '<DIV id=1 class="y x"><div>1</div><div class=x>2</div>3</div><p class="a b">4</p><p class="b a">5</p><div class="x">6<div class="xx">7'
    assert scan.markups(page) == [['<div>1</div><div class=x>2</div>3', "2", '6<div class="xx">7'], ["4"]]
    assert scan.markups("") == [[], []] and text(" <b>A&amp;B</b><!-- > -->&nbsp;1 < 2 ") == "A&B\xa01 < 2"


@pytest.mark.parametrize("before", ["", " ", "\n", "\t\r\n "])
def test_odds_arrays_after_white_space(spark, before):
    bodies = spark.createDataFrame([(1, before + '[{"id": "e1", "bookmakers": []}]')], "payload_id long, body string")
    row = with_events(bodies).first()
    assert row.is_valid and [e.id for e in row.events] == ["e1"]


def test_only_decimal_text_is_a_number(spark):
    values = {"4": 4, "4.0": 4, " 4 ": 4, "-3": -3, "1e1": 10, "4d": None, "3f": None, "0x1p3": None, "nan": None, "": None, "X": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.n for r in df.select("v", text_int("v").alias("n")).collect()} == values
