"""Reading a raw thread export. All lines are made up for the test."""

from fraudlens.sources.threads import parse_thread_lines

TIMES = "2018-04-26 10:35:40.177290+00|2018-05-12 01:00:51+00"


def test_fields_headers_and_rejected_lines(spark):
    lines = ["thread_uid|user_id|address|label|created_at|modified_at", f"1|2|QMART||{TIMES}", f'1|2|"a|b"|""|{TIMES}|more',
             f'3|4| x"y |OK|{TIMES}', "1|2|a|OK", f'1|2|"a"b|OK|{TIMES}', f"9223372036854775808|2|a|OK|{TIMES}",
             f"1|-2|a|OK|{TIMES}", f"1|2||OK|{TIMES}", "1|2|a|OK|2018-02-30 10:00:00+00|2018-05-12 01:00:51+00", None]
    rows = parse_thread_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).orderBy("line_id").collect()
    assert [(r.line_id, r.reason) for r in rows] == [
        (1, None), (2, None), (3, None), (4, "fields"), (5, "fields"), (6, "id"), (7, "id"), (8, "address"), (9, "time"), (10, "fields")]
    assert [(r.address, r.label) for r in rows[:3]] == [("QMART", None), ("a|b", ""), (' x"y ', "OK")]
