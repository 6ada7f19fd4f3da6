import datetime as dt

from churnlens.sources.delimited import ingest_export, line_quality

HEADER = ("user_id,name,email_address,username,date_of_birth,gender,location,membership_start_date,"
          "membership_end_date,subscription_plan,payment_information,renewal_status,usage_frequency,"
          "purchase_history,favorite_genres,devices_used,engagement_metrics,feedback_ratings,"
          "customer_support_interactions")

# Made-up export lines, including deliberately broken ones.
GOOD = "7,Ann,a@x.test,ann,1980-01-02,F,Eldham,2020-01-01,2025-01-20,Basic,Card,Renewed,Daily,Gift,Drama,TV ,High,4.5,3"
LINES = [
    ("f1.csv", 1, "﻿" + HEADER),
    ("f1.csv", 2, GOOD),
    ("f1.csv", 3, ""),
    ("f1.csv", 4, '8,"Bo, Jr",b@x.test,bo,1/5/2025,M,Kelsby,2025-02-30,\\N,Premium,Card,Canceled,Weekly,Gift,"Drama, Kids",Phone,Low,x,3.7'),
    ("f1.csv", 5, "U9,Cy,c@x.test,cy,1990-01-01,F,Eldham,2020-01-01,2025-03-01,Basic,Card,,Daily,Gift,,Tablet,Low,1.5,2"),
    ("f1.csv", 6, "10,Di,d@x.test"),
    ("f1.csv", 7, GOOD),
    ("f2.csv", 3, HEADER),
    ("f2.csv", 4, GOOD + ",extra,fields"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_positional_parse(spark):
    rows = {(r.file_name, r.line_no): r for r in ingest_export(_lines(spark)).collect()}
    # Headers (smallest line per file) and empty lines give no row; repeats stay.
    assert sorted(rows) == [("f1.csv", 2), ("f1.csv", 4), ("f1.csv", 5), ("f1.csv", 6), ("f1.csv", 7), ("f2.csv", 4)]
    good = rows[("f1.csv", 2)]
    assert good.user_id == 7 and good.devices_used == "TV " and good.feedback_ratings == 4.5
    assert good.membership_end_date == dt.date(2025, 1, 20) and good.customer_support_interactions == 3
    shifted = rows[("f1.csv", 4)]
    assert shifted.name == '"Bo' and shifted.email_address == ' Jr"'   # quotes mean nothing
    assert shifted.date_of_birth is None                                 # field 5 is now the username text
    short = rows[("f1.csv", 6)]
    assert short.user_id == 10 and short.username is None and short.customer_support_interactions is None
    bad_id = rows[("f1.csv", 5)]
    assert bad_id.user_id is None and bad_id.renewal_status == "" and bad_id.favorite_genres == ""
    assert rows[("f2.csv", 4)].customer_support_interactions == 3       # extra fields ignored


def test_typed_reads(spark):
    line = "5.9,N,e,u,2024-02-30,g,l,2024-02-29,\\N,p,pi,r,u,ph,fg,d,em,1e3,-2.5"
    df = spark.createDataFrame([("f", 1, HEADER), ("f", 2, line)], "file_name string, line_no bigint, line string")
    r = ingest_export(df).first()
    assert r.user_id == 5 and r.date_of_birth is None and r.membership_start_date == dt.date(2024, 2, 29)
    assert r.membership_end_date is None and r.feedback_ratings is None and r.customer_support_interactions == -2


def test_line_quality_reasons(spark):
    got = {(r.file_name, r.line_no): (r.reason, r.n_fields) for r in line_quality(_lines(spark)).collect()}
    assert got == {
        ("f1.csv", 3): ("blank", 1),
        ("f1.csv", 4): ("field_count", 21),
        ("f1.csv", 5): ("bad_user_id", 19),
        ("f1.csv", 6): ("field_count", 3),
        ("f2.csv", 4): ("field_count", 21),
    }
    bad_value = spark.createDataFrame(
        [("f", 1, HEADER), ("f", 2, GOOD.replace("2025-01-20", "1/20/2025")), ("f", 3, GOOD.replace(",4.5,", ",\\N,"))],
        "file_name string, line_no bigint, line string")
    assert [(r.line_no, r.reason) for r in line_quality(bad_value).collect()] == [(2, "bad_value")]
