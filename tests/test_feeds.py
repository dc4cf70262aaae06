"""Line-feed jobs against their SQL statements, and parser edge cases on hand-made lines."""

from __future__ import annotations

import pytest

from reelstats.plans import feeds as P
from reelstats.sources.lines import parse_integer_lines, parse_rating_lines, parse_salary_lines
from tests.oracle import assert_same, duckdb_result

CASES = [
    (P.integer_lines_parse, P.INTEGER_LINES_PARSE_SQL),
    (P.integer_parity_job, P.INTEGER_PARITY_SQL),
    (P.parity_counts_by_file, P.PARITY_COUNTS_BY_FILE_SQL),
    (P.salary_lines_parse, P.SALARY_LINES_PARSE_SQL),
    (P.salary_department_report, P.SALARY_DEPARTMENT_REPORT_SQL),
    (P.salary_group_stats_exact, P.SALARY_GROUP_STATS_EXACT_SQL),
    (P.salary_box_stats, P.SALARY_BOX_STATS_SQL),
    (P.salary_outliers, P.SALARY_OUTLIERS_SQL),
    (P.salary_histogram, P.SALARY_HISTOGRAM_SQL),
    (P.ratings_csv_ingest, P.RATINGS_CSV_INGEST_SQL),
    (P.raw_line_validation_report, P.RAW_LINE_VALIDATION_REPORT_SQL),
    (P.salary_trend_by_file, P.SALARY_TREND_BY_FILE_SQL),
    (P.department_salary_gaps, P.DEPARTMENT_SALARY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def _lines(spark, texts, file_name="f.txt"):
    rows = [(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_integer_rules(spark):
    # Made-up integer lines, deliberately malformed for the test.
    texts = ["17", " +17\t", "-0", "007", "\r", "", "12.0", "1e3", "1_000", "0x1F", "abc", "١٢",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "12 "]
    got = [r.value for r in parse_integer_lines(_lines(spark, texts)).orderBy("line_id").collect()]
    assert got == [17, 17, 0, 7, None, None, None, None, None, None, None, None,
                   9223372036854775807, None, -9223372036854775808, None]


def test_salary_rules(spark):
    # Made-up payroll lines, deliberately malformed for the test.
    texts = ["Sales 100", "Sales  100", "Sales\t100", " Sales 100", "Sales 100 extra", "sales 5\r",
             "Department Salary", "Sales 52,000", "Sales 52000.50", "Sales -7", "Größe 10", "Sales"]
    rows = parse_salary_lines(_lines(spark, texts)).orderBy("line_id").collect()
    got = [(r.department, r.salary) for r in rows]
    assert got == [("Sales", 100), (None, None), (None, None), (None, None), ("Sales", 100), ("sales", 5),
                   (None, None), (None, None), (None, None), ("Sales", -7), ("Größe", 10), (None, None)]


def test_rating_rules(spark):
    # Made-up CSV upload lines, deliberately malformed for the test.
    texts = ["movieId,rating,userId\r", "1,3.5,7\r", "movieId,rating,userId", " 2 ,\t4, 8,extra", "3,NaN,9",
             "4;3;9", '"5",3,9', "6,3.,9", "7,,9", "8,3", "", "9,+4,-10"]
    rows = parse_rating_lines(_lines(spark, texts, "r.csv")).orderBy("line_id").collect()
    assert [r.status for r in rows] == ["header", "good", "header", "good", "bad", "bad", "bad", "good",
                                        "bad", "bad", "bad", "good"]
    assert (rows[3].movie_id, rows[3].rating, rows[3].user_id) == (2, 4.0, 8)


def test_header_arriving_anywhere_is_dropped(spark):
    # Made-up upload lines: headers out of order and a file whose line 1 is not a header.
    rows = [(1, "a.csv", 3, "movieId,rating,userId"), (2, "a.csv", 1, "movieId,rating,userId"), (3, "a.csv", 2, "1,2,3"),
            (4, "b.csv", 1, "x,y,z"), (5, "b.csv", 2, "movieId,rating,userId")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    st = {r.line_id: r.status for r in parse_rating_lines(df).collect()}
    assert st == {1: "header", 2: "header", 3: "good", 4: "header", 5: "bad"}


def test_deciles_within_rank_error(spark, sf001):
    got = P.salary_deciles_approx(spark, sf001)
    exact = duckdb_result(sf001, f"SELECT department, salary FROM {P.VALID_SALARIES_SQL}")
    by_dept = {d: sorted(g.salary.tolist()) for d, g in exact.groupby("department")}
    rows = got.collect()
    assert len(rows) == 9 * len(by_dept)
    import math
    for r in rows:
        xs = by_dept[r.department]
        n = len(xs)
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_salary_field_is_trimmed_only_on_request(spark):
    lines = _lines(spark, ["Ops 100\t", "Ops 100"])
    assert parse_salary_lines(lines).where("status = 'good'").count() == 1
    assert parse_salary_lines(lines, trim=True).where("status = 'good'").count() == 2
