"""Jobs over the raw line feeds: integer files, payroll files and uploaded rating CSVs.

Every line is validated by column expressions; lines that fail go to a quarantine table
with their file name, line number and text instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import stats as S
from reelstats.operators.words import clean_word_counts, top_and_bottom
from reelstats.session import checkpoint_root
from reelstats.sources import read_table, write_table
from reelstats.sources.lines import (
    BAD,
    GOOD,
    HEADER,
    parse_integer_lines,
    parse_rating_lines,
    parse_salary_lines,
    quarantine,
    rating_fields,
)
from reelstats.sources.text_files import read_text_lines

# ---------------------------------------------------------------- SQL building blocks
# Trim of spaces, tabs, CR and LF; plain signed integer text; one trailing CR removed.
_TRIM4 = "' ' || chr(9) || chr(13) || chr(10)"
_NO_CR = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
INTEGER_LINES_SQL = f"""(SELECT *, CASE WHEN regexp_full_match(trim(line, {_TRIM4}), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(line, {_TRIM4}) AS BIGINT) END AS value FROM number_lines)"""
SALARY_LINES_SQL = f"""(SELECT line_id, file_name, line_no, line,
        CASE WHEN len(f) >= 2 AND f[1] <> '' AND regexp_full_match(trim(f[2], ' ' || chr(9)), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) END AS salary, f[1] AS dept
      FROM (SELECT *, string_split({_NO_CR}, ' ') AS f FROM payroll_lines))"""
VALID_SALARIES_SQL = f"(SELECT line_id, file_name, line_no, dept AS department, salary FROM {SALARY_LINES_SQL} WHERE salary IS NOT NULL)"


def _integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_integer_lines(read_table(spark, tables_dir, "number_lines"))


def _salaries(spark: SparkSession, tables_dir: str, trim: bool = False) -> DataFrame:
    return parse_salary_lines(read_table(spark, tables_dir, "payroll_lines"), trim)


def _valid_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _salaries(spark, tables_dir).where(F.col("status") == GOOD).select(
        "line_id", "file_name", "line_no", "department", "salary"
    )


# ------------------------------------------------------------------------- integers
def _write_lines(parsed: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Writes good and bad lines in one pass, as the parts ``status=good`` and ``status=bad`` of a table; returns the good ones.

    Only bad lines keep their text.
    """
    lines = parsed.withColumn("line", F.when(F.col("status") == BAD, F.col("line")))
    return write_table(lines, name, out_dir, partition_by=["status"]).where(F.col("status") == GOOD)


def integer_lines_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed integer values, one row per valid line with its source position.

    Invalid lines (blank, decimals, exponents, underscores, hex, words, non-ASCII digits,
    values beyond 64 bits) are kept aside with their text.
    """
    return _write_lines(_integers(spark, tables_dir), "integer_lines_parse", out_dir).select("line_id", "file_name", "line_no", "value")


INTEGER_LINES_PARSE_SQL = f"SELECT line_id, file_name, line_no, value FROM {INTEGER_LINES_SQL} WHERE value IS NOT NULL"


def parity_counts(values: DataFrame, col: str = "value") -> DataFrame:
    """Exactly two rows, 'even' and 'odd', counting non-null values (-3 is odd, -0 even)."""
    even = F.col(col) % 2 == 0
    one = values.agg(F.count_if(even).alias("even"), F.count_if(~even).alias("odd"))
    return one.select(F.expr("stack(2, 'even', even, 'odd', odd) AS (parity, n)"))


def integer_parity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts even and odd values of the valid integer lines; invalid lines are quarantined."""
    # Parsing twice costs less than keeping all lines.
    parsed = _integers(spark, tables_dir)
    write_table(quarantine(parsed), "integer_parity_quarantine", out_dir)
    return write_table(parity_counts(parsed.where(F.col("status") == GOOD)), "integer_parity_job", out_dir)


INTEGER_PARITY_SQL = f"""
SELECT 'even' AS parity, count(*) FILTER (WHERE value % 2 = 0) AS n FROM {INTEGER_LINES_SQL}
UNION ALL SELECT 'odd', count(*) FILTER (WHERE value % 2 <> 0) FROM {INTEGER_LINES_SQL}"""


def parity_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even, odd and invalid line counts of every integer file."""
    v = F.col("value")
    return _integers(spark, tables_dir).groupBy("file_name").agg(
        F.count_if(v.isNotNull() & (v % 2 == 0)).alias("n_even"),
        F.count_if(v.isNotNull() & (v % 2 != 0)).alias("n_odd"),
        F.count_if(v.isNull()).alias("n_invalid"),
    )


PARITY_COUNTS_BY_FILE_SQL = f"""
SELECT file_name, count(*) FILTER (WHERE value % 2 = 0) AS n_even, count(*) FILTER (WHERE value % 2 <> 0) AS n_odd,
       count(*) FILTER (WHERE value IS NULL) AS n_invalid FROM {INTEGER_LINES_SQL} GROUP BY file_name"""


# ------------------------------------------------------------------------- salaries
def salary_lines_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed (department, salary) rows, one per valid payroll line with its source position."""
    stored = _write_lines(_salaries(spark, tables_dir, trim=True), "salary_lines_parse", out_dir)
    return stored.select("line_id", "file_name", "line_no", "department", "salary")


SALARY_LINES_PARSE_SQL = f"SELECT * FROM {VALID_SALARIES_SQL}"


def salary_department_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per department: n, total, mean, exact lower median and sample standard deviation."""
    parsed = _salaries(spark, tables_dir)
    write_table(quarantine(parsed), "salary_report_quarantine", out_dir)
    report = S.group_report(parsed.where(F.col("status") == GOOD), "department", "salary")
    return write_table(report, "salary_department_report", out_dir)


SALARY_DEPARTMENT_REPORT_SQL = f"""
SELECT department, count(*) AS n, CAST(sum(salary) AS BIGINT) AS total, avg(salary) AS mean,
       quantile_disc(salary, 0.5) AS median, stddev_samp(salary) AS std
FROM {VALID_SALARIES_SQL} GROUP BY department"""


DEPARTMENT_TOTALS_SQL = f"""
SELECT department, count(*) AS n, CAST(sum(salary) AS BIGINT) AS total FROM {VALID_SALARIES_SQL} GROUP BY department"""


def salary_group_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: n, mean, exact lower median and sample standard deviation."""
    good = _valid_salaries(spark, tables_dir)
    return S.group_report(good, "department", "salary").select("department", "n", "mean", "median", "std")


SALARY_GROUP_STATS_EXACT_SQL = f"""
SELECT department, count(*) AS n, avg(salary) AS mean, quantile_disc(salary, 0.5) AS median,
       stddev_samp(salary) AS std FROM {VALID_SALARIES_SQL} GROUP BY department"""


def salary_trend_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payroll file and department: valid line count, salary total and exact lower median.

    Comparing files shows departments whose salaries drift or disagree between uploads.
    The median is exact in integer arithmetic; groups are (file, department) pairs.
    """
    good = _valid_salaries(spark, tables_dir).withColumn("_g", F.struct("file_name", "department"))
    med = S.lower_median(good, "_g", "salary")
    sums = good.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.try_sum("salary").alias("total"))
    return sums.join(med, "_g").select(
        F.col("_g.file_name").alias("file_name"), F.col("_g.department").alias("department"), "n", "total",
        F.col("median").cast("bigint").alias("median"),
    )


SALARY_TREND_BY_FILE_SQL = f"""
SELECT file_name, department, count(*) AS n, CAST(sum(salary) AS BIGINT) AS total, quantile_disc(salary, 0.5) AS median
FROM {VALID_SALARIES_SQL} GROUP BY file_name, department"""


def salary_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department box-plot numbers: quartiles, whiskers at 1.5 IQR and outlier count."""
    return S.box_stats(_valid_salaries(spark, tables_dir), "department", "salary").select(
        "department", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


_FENCED_SQL = f"""(SELECT s.*, q.q1, q.q3, q.n, q.median, q.q1 - 1.5 * (q.q3 - q.q1) AS lo_f, q.q3 + 1.5 * (q.q3 - q.q1) AS hi_f
   FROM {VALID_SALARIES_SQL} s JOIN (SELECT department, count(*) AS n, quantile_cont(salary, 0.25) AS q1,
        quantile_cont(salary, 0.5) AS median, quantile_cont(salary, 0.75) AS q3 FROM {VALID_SALARIES_SQL} GROUP BY department) q
   USING (department))"""

SALARY_BOX_STATS_SQL = f"""
SELECT department, n, q1, median, q3,
       min(salary) FILTER (WHERE salary BETWEEN lo_f AND hi_f) AS whisker_lo,
       max(salary) FILTER (WHERE salary BETWEEN lo_f AND hi_f) AS whisker_hi,
       count(*) FILTER (WHERE NOT salary BETWEEN lo_f AND hi_f) AS n_outliers
FROM {_FENCED_SQL} GROUP BY department, n, q1, median, q3"""


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid payroll line outside its department's box-plot fences."""
    return S.outliers(_valid_salaries(spark, tables_dir), "department", "salary").select(
        "line_id", "file_name", "line_no", "department", "salary", "side"
    )


SALARY_OUTLIERS_SQL = f"""
SELECT line_id, file_name, line_no, department, salary, CASE WHEN salary < lo_f THEN 'low' ELSE 'high' END AS side
FROM {_FENCED_SQL} WHERE salary < lo_f OR salary > hi_f"""


def salary_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of all valid salaries, ``bins`` rows including empty bins."""
    return S.histogram(_valid_salaries(spark, tables_dir), "salary", bins)


SALARY_HISTOGRAM_SQL = f"""
WITH s AS (SELECT CAST(salary AS DOUBLE) AS v FROM {VALID_SALARIES_SQL}),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM s),
c AS (SELECT CAST(least(19, floor((v - lo) * 20 / (hi - lo))) AS INTEGER) AS bin, count(*) AS n FROM s, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * ((hi - lo) / 20) AS lo_edge, lo + (b.bin + 1) * ((hi - lo) / 20) AS hi_edge,
       coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(20)) b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin"""

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def salary_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles per department: the salary at rank ceil(p*n), exact although an approximation would do."""
    return S.quantiles(_valid_salaries(spark, tables_dir), "department", "salary", DECILES)


# ------------------------------------------------------------------------ rating CSV
def ratings_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings from uploaded CSV lines; headers dropped per file, bad lines quarantined.

    The table is replaced on every run, so a rerun never adds rows twice.
    """
    parsed = parse_rating_lines(read_table(spark, tables_dir, "rating_lines")).where(F.col("status") != HEADER)
    stored = _write_lines(parsed, "ratings_csv_ingest", out_dir)
    return stored.select("line_id", "file_name", "line_no", "movie_id", "rating", "user_id")


_RATING_LINES_SQL = """(SELECT l.*, h.file_name IS NOT NULL AS is_header, string_split(l.clean, ',') AS f
   FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean FROM rating_lines) l
   LEFT JOIN (SELECT DISTINCT file_name, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
              FROM rating_lines WHERE line_no = 1) h ON l.file_name = h.file_name AND l.clean = h.clean)"""
_T = "' ' || chr(9)"
PARSED_RATING_LINES_SQL = f"""(SELECT line_id, file_name, line_no, is_header,
    CASE WHEN len(f) >= 3 AND regexp_full_match(trim(f[1], {_T}), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], {_T}), '[+-]?[0-9]+')
              AND regexp_full_match(trim(f[2], {_T}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
              AND TRY_CAST(trim(f[1], {_T}) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], {_T}) AS BIGINT) IS NOT NULL
         THEN true ELSE false END AS ok,
    TRY_CAST(trim(f[1], {_T}) AS BIGINT) AS movie_id, TRY_CAST(trim(f[2], {_T}) AS DOUBLE) AS rating,
    TRY_CAST(trim(f[3], {_T}) AS BIGINT) AS user_id FROM {_RATING_LINES_SQL})"""

RATINGS_CSV_INGEST_SQL = f"""
SELECT line_id, file_name, line_no, movie_id, rating, user_id FROM {PARSED_RATING_LINES_SQL} WHERE ok AND NOT is_header"""


def raw_line_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file: number of lines, header lines, good lines and bad lines."""

    def per_file(parsed: DataFrame, feed: str) -> DataFrame:
        s = F.col("status")
        return parsed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(s == HEADER).alias("n_header"),
            F.count_if(s == GOOD).alias("n_good"),
            F.count_if(s == BAD).alias("n_bad"),
        ).select(F.lit(feed).alias("feed"), "*")

    return (
        per_file(_integers(spark, tables_dir), "integers")
        .unionByName(per_file(_salaries(spark, tables_dir), "salaries"))
        .unionByName(per_file(parse_rating_lines(read_table(spark, tables_dir, "rating_lines")), "ratings"))
    )


RAW_LINE_VALIDATION_REPORT_SQL = f"""
SELECT 'integers' AS feed, file_name, count(*) AS n_lines, CAST(0 AS BIGINT) AS n_header,
       count(value) AS n_good, count(*) - count(value) AS n_bad FROM {INTEGER_LINES_SQL} GROUP BY file_name
UNION ALL
SELECT 'salaries', file_name, count(*), 0, count(salary), count(*) - count(salary) FROM {SALARY_LINES_SQL} GROUP BY file_name
UNION ALL
SELECT 'ratings', file_name, count(*), count(*) FILTER (WHERE is_header),
       count(*) FILTER (WHERE ok AND NOT is_header), count(*) FILTER (WHERE NOT ok AND NOT is_header)
FROM {PARSED_RATING_LINES_SQL} GROUP BY file_name"""


def rating_files_load(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Loads the rating CSV files under ``path`` as typed ratings.

    Lines equal to their file's first line are headers and go.  Good and bad lines are written in one
    pass, as the parts ``status=good`` and ``status=bad`` of one table; bad ones keep their file and text.
    """
    lines = read_text_lines(spark, path).where("line != header")
    movie, rating, user = rating_fields("line")
    parsed = lines.select(
        "file_name", movie.alias("movie_id"), rating.alias("rating"), user.alias("user_id"),
        F.when(movie.isNull(), F.col("line")).alias("bad_line"), F.when(movie.isNull(), BAD).otherwise(GOOD).alias("status"),
    )
    stored = write_table(parsed, "rating_files", out_dir, partition_by=["status"])
    return stored.where(F.col("status") == GOOD).select("file_name", "movie_id", "rating", "user_id")


def text_files_report(spark: SparkSession, integers_path: str, salaries_path: str, corpus_path: str, k: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """One report on three folders of text files: parity counts, salary statistics per department, most and least frequent words.

    Integer files hold a whole number per line, salary files a department, a space and a whole salary.  Lines that do not
    are written to the tables ``integer_file_quarantine`` and ``salary_file_quarantine`` with their file.
    """
    checkpoint_root(spark)
    numbers = parse_integer_lines(read_text_lines(spark, integers_path))
    salaries = parse_salary_lines(read_text_lines(spark, salaries_path), trim=True)
    for parsed, name in ((numbers, "integer_file_quarantine"), (salaries, "salary_file_quarantine")):
        write_table(quarantine(parsed), name, out_dir)
    parity = parity_counts(numbers.where(F.col("status") == GOOD)).withColumnRenamed("parity", "name")
    pay = S.group_report(salaries.where(F.col("status") == GOOD), "department", "salary").withColumnRenamed("department", "name")
    words = top_and_bottom(clean_word_counts(read_text_lines(spark, corpus_path)).checkpoint(), k)
    parts = [
        parity.withColumn("report", F.lit("integers")),
        pay.withColumn("report", F.lit("salaries")),
        words.select(F.concat("list", F.lit("_words")).alias("report"), F.col("word").alias("name"), "n"),
    ]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return write_table(report.select("report", "name", "n", "total", "mean", "median", "std"), "text_files_report", out_dir)


def department_salary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the salaries of every two departments lie, and how often one pays more than the other."""
    valid = _salaries(spark, tables_dir, trim=True).where(F.col("status") == GOOD)
    gaps = S.distribution_gaps(valid, "department", "salary")
    return gaps.select(
        "department_a", "department_b", "n_a", "n_b", "median_gap", "share_a_higher", "max_distance"
    )


DEPARTMENT_SALARY_GAPS_SQL = f"""
WITH c AS (SELECT department AS d, salary AS s, count(*) AS c FROM {VALID_SALARIES_SQL} GROUP BY ALL),
g AS (SELECT d, sum(c)::BIGINT AS n FROM c GROUP BY d),
m AS (SELECT department AS d, quantile_disc(salary, 0.5) AS m FROM {VALID_SALARIES_SQL} GROUP BY ALL),
f AS (SELECT g.d, v.s, coalesce(c.c, 0) AS c, sum(coalesce(c.c, 0)) OVER (PARTITION BY g.d ORDER BY v.s) AS upto, g.n
      FROM g CROSS JOIN (SELECT DISTINCT s FROM c) v LEFT JOIN c ON c.d = g.d AND c.s = v.s)
SELECT a.d AS department_a, b.d AS department_b, a.n AS n_a, b.n AS n_b,
       any_value(ma.m) - any_value(mb.m) AS median_gap,
       sum(a.c * (b.upto - b.c / 2)) / a.n / b.n AS share_a_higher, max(abs(a.upto / a.n - b.upto / b.n)) AS max_distance
FROM f a JOIN f b ON a.s = b.s AND a.d < b.d JOIN m ma ON ma.d = a.d JOIN m mb ON mb.d = b.d GROUP BY a.d, b.d, a.n, b.n"""
