"""Parsing the raw line feeds into typed rows plus a quarantine of rejected lines.

Each parser takes a DataFrame of lines (``line_id, file_name, line_no, line``) and returns
the same rows with the parsed fields and a ``status`` column, so one scan feeds both the
good-rows table and the quarantine.  Everything is a column expression: no Python runs
per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.parsing import strict_decimal, strict_long, strip_one_cr, trim_chars

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

GOOD, BAD, HEADER = "good", "bad", "header"


def integer_value(line: Column | str) -> Column:
    """Integer of a line trimmed of spaces, tabs, CR and LF at both ends; null when invalid."""
    return strict_long(trim_chars(line, " \t\r\n"))


def parse_integer_lines(lines: DataFrame) -> DataFrame:
    """Adds ``value`` and ``status`` ('good' or 'bad') to integer lines (any other columns kept)."""
    v = integer_value("line")
    return lines.select("*", v.alias("value")).withColumn(
        "status", F.when(F.col("value").isNotNull(), F.lit(GOOD)).otherwise(F.lit(BAD))
    )


def salary_fields(line: Column | str, trim: bool = False) -> tuple[Column, Column]:
    """(department, salary) of a 'Department Salary' line; both null when invalid.

    One trailing CR is removed and the line is split at every single space, so two
    adjacent spaces make an empty field.  The department is field 1 as written and must be
    non-empty; the salary is field 2, a plain 64-bit integer, which spaces and tabs may
    surround only with ``trim``.  Later fields are ignored.
    """
    fields = F.split(strip_one_cr(line), " ", -1)
    dept = F.try_element_at(fields, F.lit(1))
    salary = F.try_element_at(fields, F.lit(2))
    salary = strict_long(trim_chars(salary, " \t") if trim else salary)
    ok = (F.size(fields) >= 2) & (dept != F.lit("")) & salary.isNotNull()
    return F.when(ok, dept), F.when(ok, salary)


def parse_salary_lines(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Adds ``department``, ``salary`` and ``status`` to payroll lines (any other columns kept)."""
    dept, salary = salary_fields("line", trim)
    return lines.select("*", dept.alias("department"), salary.alias("salary")).withColumn(
        "status", F.when(F.col("salary").isNotNull(), F.lit(GOOD)).otherwise(F.lit(BAD))
    )


def rating_fields(clean_line: Column | str) -> tuple[Column, Column, Column]:
    """(movie_id, rating, user_id) of a CSV line without its CR; all null when invalid."""
    fields = F.split(F.col(clean_line) if isinstance(clean_line, str) else clean_line, ",", -1)

    def field(i: int) -> Column:
        return trim_chars(F.try_element_at(fields, F.lit(i)), " \t")

    movie, rating, user = strict_long(field(1)), strict_decimal(field(2)), strict_long(field(3))
    ok = (F.size(fields) >= 3) & movie.isNotNull() & rating.isNotNull() & user.isNotNull()
    return F.when(ok, movie), F.when(ok, rating), F.when(ok, user)


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, clean`` of every file's line 1, without its trailing CR."""
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", strip_one_cr("line").alias("clean"))
        .distinct()
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Adds ``movie_id, rating, user_id`` and ``status`` ('header', 'good' or 'bad').

    A line equal to its file's line 1 (after removing one trailing CR) is a header wherever
    it occurs.  The header table has one row per file, so Spark broadcasts it when its bytes
    allow, and otherwise splits the join where one file is huge.
    """
    clean = lines.select(*LINE_COLUMNS, strip_one_cr("line").alias("clean"))
    headers = file_headers(lines).withColumn("is_header", F.lit(True))
    movie, rating, user = rating_fields("clean")
    tagged = clean.join(headers, ["file_name", "clean"], "left")
    return tagged.select(
        *LINE_COLUMNS,
        movie.alias("movie_id"),
        rating.alias("rating"),
        user.alias("user_id"),
        F.when(F.col("is_header"), F.lit(HEADER))
        .when(movie.isNotNull(), F.lit(GOOD))
        .otherwise(F.lit(BAD))
        .alias("status"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their source position (the columns present of it) and text."""
    keep = [c for c in LINE_COLUMNS if c in parsed.columns]
    return parsed.where(F.col("status") == BAD).select(*keep)
