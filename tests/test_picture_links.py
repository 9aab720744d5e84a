"""Links to reports with pictures, on small made-up pages."""

from __future__ import annotations

import datetime as dt
from starlayer.plans import jobs
from starlayer.schemas import SILVER

AT = dt.datetime(2024, 1, 1)
HEAD = "<tr>" + "".join(f"<th>{h}</th>" for h in ("Date / Time", "City", "State", "Country", "Shape", "Duration", "Summary", "Images")) + "</tr>"


def _row(first, city="Troy", images="Yes", minute=10):
    cells = (f"01/02/20 12:{minute}", city, "NY", "USA", "Light", "1 min", "seen", images)
    return f"<tr><td>{first}{cells[0]}</td>" + "".join(f"<td>{c}</td>" for c in cells[1:]) + "</tr>"


def test_links_of_merged_rows(spark, tmp_path):
    month = "<table>" + HEAD + "".join(
        [
            _row("<A name=x></A><a HREF=' ../s/2.html?a=1&amp;b=2 '>"),
            _row("<a href=/s/1.html>", minute=40),
            _row("<a href=/s/1.html>", minute=50),
            _row("", minute=55),
            _row("<a href='/s/3.html'>", city="Rome", images="No"),
            _row("", city="Utica"),
            _row("<a href='http://[bad'>", city="Olean"),
        ]
    ) + "</table>"
    index = "<table><tr><td><a href='m/1.html'>1</a><a href='m/1.html'>again</a></td></tr></table>"
    rows = [(1, "https://h/a/by_month.html", AT, 200, index), (2, "https://h/a/m/1.html", AT, 200, month)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string")
    pages.write.parquet(f"{tmp_path}/web_pages.parquet")
    result = jobs.silver_picture_links(spark, str(tmp_path))
    assert {r["city"]: r["picture_urls"] for r in result.collect()} == {
        "Troy": ["https://h/a/s/2.html?a=1&b=2", "https://h/s/1.html"], "Rome": [], "Utica": [], "Olean": []
    }
