"""Queries over the staff register (``worker``, ``worker_clone``, ``title``).

Each query is a function ``(spark, base_dir, **params) -> DataFrame``; where
the result can be stated in SQL, a DuckDB-dialect constant ``<NAME>_SQL``
beside it states the same result over tables registered under their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text
from scrubjay.functions.dates import in_month
from scrubjay.operators import ranking, relational
from scrubjay.sources.tables import read_table

WORKER_COLUMNS = ["worker_id", "first_name", "last_name", "salary", "joining_date", "department"]


def _worker(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "worker")


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# ------------------------------------------------------------ column edits

def worker_name_upper(spark: SparkSession, base_dir: str, upper: bool = True) -> DataFrame:
    """First names under the alias worker_name, upper-cased by Unicode rules."""
    name = F.upper("first_name") if upper else F.col("first_name")
    return _worker(spark, base_dir).select("worker_id", name.alias("worker_name"))


WORKER_NAME_UPPER_SQL = "SELECT worker_id, upper(first_name) AS worker_name FROM worker"


def first_name_prefix(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` characters of each first name."""
    return _worker(spark, base_dir).select(
        "worker_id", F.substring("first_name", 1, n).alias("worker_name"))


FIRST_NAME_PREFIX_SQL = "SELECT worker_id, substring(first_name, 1, 3) AS worker_name FROM worker"


def letter_position_in_name(spark: SparkSession, base_dir: str, name: str = "Amitabh",
                            letter: str = "a") -> DataFrame:
    """1-based case-sensitive position of ``letter`` in first names equal to ``name``."""
    w = _worker(spark, base_dir)
    return (w.filter(F.col("first_name") == name)
            .select("worker_id", text.position_of("first_name", letter).alias("position")))


LETTER_POSITION_IN_NAME_SQL = """
SELECT worker_id, CAST(instr(first_name, 'a') AS INTEGER) AS position
FROM worker WHERE first_name = 'Amitabh'
"""


def trimmed_first_names(spark: SparkSession, base_dir: str, side: str = "right") -> DataFrame:
    """First names with spaces removed from one side only."""
    return _worker(spark, base_dir).select(
        "worker_id", text.trim_side("first_name", side).alias("first_name"))


TRIMMED_FIRST_NAMES_SQL = "SELECT worker_id, rtrim(first_name, ' ') AS first_name FROM worker"


def distinct_department_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct department-name lengths, trailing blanks not counted."""
    return (_worker(spark, base_dir)
            .select(text.length_without_trailing_blanks("department").alias("length"))
            .distinct())


DISTINCT_DEPARTMENT_NAME_LENGTHS_SQL = """
SELECT DISTINCT CAST(length(rtrim(department, ' ')) AS INTEGER) AS length FROM worker
"""


def first_name_replace(spark: SparkSession, base_dir: str, find: str = "a",
                       put: str = "A") -> DataFrame:
    """First names with every occurrence of ``find`` replaced by ``put``."""
    return _worker(spark, base_dir).select(
        "worker_id", F.replace("first_name", F.lit(find), F.lit(put)).alias("first_name"))


FIRST_NAME_REPLACE_SQL = "SELECT worker_id, replace(first_name, 'a', 'A') AS first_name FROM worker"


def full_name_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """``first + ' ' + last``, a missing part read as empty."""
    return _worker(spark, base_dir).select("worker_id", text.full_name().alias("full_name"))


FULL_NAME_CONCAT_SQL = """
SELECT worker_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM worker
"""


# ------------------------------------------------------------ filters

def distinct_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct department values, compared exactly."""
    return _worker(spark, base_dir).select("department").distinct()


DISTINCT_DEPARTMENTS_SQL = "SELECT DISTINCT department FROM worker"


def workers_named_in_list(spark: SparkSession, base_dir: str,
                          names: Sequence[str] = ("Vipul", "Satish"),
                          negate: bool = False) -> DataFrame:
    """Workers whose first name is (or, with ``negate``, is not) in ``names``."""
    w = _worker(spark, base_dir)
    if negate:
        return relational.not_in_values(w, "first_name", names)
    return w.filter(F.col("first_name").isin(list(names)))


WORKERS_NAMED_IN_LIST_SQL = "SELECT * FROM worker WHERE first_name IN ('Vipul', 'Satish')"


def department_members(spark: SparkSession, base_dir: str,
                       department: str = "Admin") -> DataFrame:
    """Workers whose department equals ``department`` exactly."""
    return _worker(spark, base_dir).filter(F.col("department") == department)


DEPARTMENT_MEMBERS_SQL = "SELECT * FROM worker WHERE department = 'Admin'"


def department_member_count(spark: SparkSession, base_dir: str,
                            department: str = "Admin") -> DataFrame:
    """The companion count of :func:`department_members`."""
    return department_members(spark, base_dir, department).agg(
        F.count(F.lit(1)).alias("employee_count"))


def first_name_contains(spark: SparkSession, base_dir: str, part: str = "a") -> DataFrame:
    """Workers whose first name contains ``part`` (case-sensitive)."""
    return _worker(spark, base_dir).filter(F.col("first_name").contains(part))


FIRST_NAME_CONTAINS_SQL = "SELECT * FROM worker WHERE strpos(first_name, 'a') > 0"


def first_name_pattern(spark: SparkSession, base_dir: str, pattern: str = "_____h") -> DataFrame:
    """Workers whose whole first name matches a LIKE pattern (``_`` one char, ``%`` any run;
    all other characters, a backslash included, stand for themselves)."""
    return _worker(spark, base_dir).filter(F.col("first_name").like(pattern.replace("\\", "\\\\")))


FIRST_NAME_PATTERN_SQL = "SELECT * FROM worker WHERE first_name LIKE '_____h'"


def salary_range_workers(spark: SparkSession, base_dir: str, lo: int = 100000,
                         hi: int = 500000) -> DataFrame:
    """Workers with ``lo <= salary <= hi``."""
    return _worker(spark, base_dir).filter(F.col("salary").between(lo, hi))


SALARY_RANGE_WORKERS_SQL = "SELECT * FROM worker WHERE salary BETWEEN 100000 AND 500000"


def salary_range_full_names(spark: SparkSession, base_dir: str, lo: int = 50000,
                            hi: int = 100000) -> DataFrame:
    """Full names and salaries of workers with ``lo <= salary <= hi``."""
    return (_worker(spark, base_dir).filter(F.col("salary").between(lo, hi))
            .select("worker_id", text.full_name().alias("worker_name"), "salary"))


SALARY_RANGE_FULL_NAMES_SQL = """
SELECT worker_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS worker_name, salary
FROM worker WHERE salary BETWEEN 50000 AND 100000
"""


def joined_in_month(spark: SparkSession, base_dir: str, year: int = 2020,
                    month: int = 2) -> DataFrame:
    """Workers who joined in the calendar month (range pushed to the scan)."""
    return _worker(spark, base_dir).filter(in_month("joining_date", year, month))


JOINED_IN_MONTH_SQL = """
SELECT * FROM worker
WHERE joining_date >= TIMESTAMP '2020-02-01' AND joining_date < TIMESTAMP '2020-03-01'
"""


def odd_even_workers(spark: SparkSession, base_dir: str, odd: bool = True) -> DataFrame:
    """Workers with odd (or even) worker_id."""
    return relational.parity(_worker(spark, base_dir), "worker_id", odd)


ODD_EVEN_WORKERS_SQL = "SELECT * FROM worker WHERE worker_id % 2 <> 0"


def first_half_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workers whose id is at most half the row count."""
    return relational.at_most_half_count(_worker(spark, base_dir), "worker_id")


FIRST_HALF_ROWS_SQL = """
SELECT * FROM worker WHERE worker_id <= (SELECT count(*) // 2 FROM worker)
"""


def highest_paid_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workers earning the overall maximum salary."""
    return relational.rows_at_max(_worker(spark, base_dir), "salary").select(
        "worker_id", "first_name", "salary")


HIGHEST_PAID_WORKERS_SQL = """
SELECT worker_id, first_name, salary FROM worker WHERE salary = (SELECT max(salary) FROM worker)
"""


def last_worker_rows(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Workers with ``worker_id > max(worker_id) - n``."""
    return relational.key_tail(_worker(spark, base_dir), "worker_id", n)


LAST_WORKER_ROWS_SQL = """
SELECT * FROM worker WHERE worker_id > (SELECT max(worker_id) - 1 FROM worker)
"""


def last_n_workers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Exactly the ``n`` rows with the largest ids."""
    return ranking.top_rows(_worker(spark, base_dir), n, [F.col("worker_id").desc()])


LAST_N_WORKERS_SQL = "SELECT * FROM worker ORDER BY worker_id DESC LIMIT 5"


def rows_twice(spark: SparkSession, base_dir: str, department: str = "HR") -> DataFrame:
    """The department's rows followed by the same rows again (UNION ALL)."""
    return relational.repeat_rows(
        _worker(spark, base_dir).filter(F.col("department") == department), 2)


ROWS_TWICE_SQL = """
SELECT * FROM worker WHERE department = 'HR'
UNION ALL
SELECT * FROM worker WHERE department = 'HR'
"""


# ------------------------------------------------------------ ordering and ranking

def workers_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """All workers by first name ascending, department descending (binary text order)."""
    return _worker(spark, base_dir).orderBy(
        F.col("first_name").asc_nulls_first(), F.col("department").desc_nulls_last(),
        F.col("worker_id").asc())


WORKERS_SORTED_SQL = """
SELECT * FROM worker
ORDER BY first_name ASC NULLS FIRST, department DESC NULLS LAST, worker_id ASC
"""

def _by_salary() -> list:
    return [F.col("salary").desc_nulls_last(), F.col("worker_id").asc()]


def _by_salary_reversed() -> list:
    return [F.col("salary").asc_nulls_first(), F.col("worker_id").desc()]


def top_salary_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-paid workers, ties by worker_id."""
    return ranking.top_rows(_worker(spark, base_dir), n, _by_salary())


TOP_SALARY_ROWS_SQL = """
SELECT * FROM worker ORDER BY salary DESC NULLS LAST, worker_id ASC LIMIT 10
"""


def nth_salary_row(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The worker in position ``n`` by salary (highest first), or the last one."""
    return ranking.nth_row(_worker(spark, base_dir), n, _by_salary(), _by_salary_reversed())


NTH_SALARY_ROW_SQL = """
SELECT * FROM (
  SELECT * FROM worker ORDER BY salary DESC NULLS LAST, worker_id ASC LIMIT 5
) ORDER BY salary ASC NULLS FIRST, worker_id DESC LIMIT 1
"""


def salary_at_distinct_rank(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Workers whose salary is the n-th highest distinct salary (all ties)."""
    return ranking.rows_at_distinct_rank(_worker(spark, base_dir), "salary", n).select(
        "worker_id", "salary")


SALARY_AT_DISTINCT_RANK_SQL = """
WITH ranked AS (
  SELECT salary, dense_rank() OVER (ORDER BY salary DESC) AS rk
  FROM (SELECT DISTINCT salary FROM worker WHERE salary IS NOT NULL)
)
SELECT w.worker_id, w.salary FROM worker w JOIN ranked r ON w.salary = r.salary WHERE r.rk = 4
"""


def nth_highest_distinct_salary(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The n-th highest distinct salary (smallest when fewer exist)."""
    return ranking.nth_distinct(_worker(spark, base_dir), "salary", n)


NTH_HIGHEST_DISTINCT_SALARY_SQL = """
SELECT min(salary) AS salary FROM (
  SELECT DISTINCT salary FROM worker WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 2
)
"""


def second_highest_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest salary strictly below the maximum."""
    return ranking.max_below_max(_worker(spark, base_dir), "salary")


SECOND_HIGHEST_SALARY_SQL = """
SELECT max(salary) AS salary FROM worker WHERE salary < (SELECT max(salary) FROM worker)
"""


def top_distinct_salaries(spark: SparkSession, base_dir: str, n: int = 3,
                          lowest: bool = False) -> DataFrame:
    """The ``n`` highest (or lowest) distinct salaries, null counted as the lowest value."""
    return ranking.top_distinct(_worker(spark, base_dir), "salary", n, lowest)


TOP_DISTINCT_SALARIES_SQL = """
SELECT salary FROM (
  SELECT DISTINCT salary FROM worker ORDER BY salary DESC NULLS LAST LIMIT 3
) ORDER BY salary DESC NULLS LAST
"""


# ------------------------------------------------------------ grouping

def department_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workers per department, largest first."""
    return relational.count_by(_worker(spark, base_dir), "department", "employee_count")


DEPARTMENT_HEADCOUNT_SQL = """
SELECT department, count(*) AS employee_count FROM worker GROUP BY department
ORDER BY employee_count DESC, department ASC NULLS FIRST
"""


def small_departments(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Departments with fewer than ``n`` workers."""
    return relational.small_groups(_worker(spark, base_dir), "department", n,
                                   "department_count")


SMALL_DEPARTMENTS_SQL = """
SELECT department, count(*) AS department_count FROM worker GROUP BY department
HAVING count(*) < 5
"""


def department_salary_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total salary per department."""
    return relational.exact_sum_by(_worker(spark, base_dir), "department", "salary",
                                   "total_salary")


DEPARTMENT_SALARY_TOTALS_SQL = """
SELECT department, CAST(sum(salary) AS DECIMAL(38,0)) AS total_salary FROM worker
GROUP BY department
"""


def department_top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-paid worker(s) of each non-null department."""
    return relational.group_argmax_rows(_worker(spark, base_dir), "department", "salary").select(
        "worker_id", "first_name", "salary", "department")


DEPARTMENT_TOP_EARNERS_SQL = """
SELECT w.worker_id, w.first_name, w.salary, w.department
FROM worker w JOIN (
  SELECT department, max(salary) AS m FROM worker WHERE department IS NOT NULL GROUP BY department
) d ON w.department = d.department AND w.salary = d.m
"""


def department_max_salary_matches(spark: SparkSession, base_dir: str,
                                  departments: Sequence[str] = ("HR", "Admin", "Account"),
                                  ) -> DataFrame:
    """Distinct (first_name, salary, department) of anyone earning a listed
    department's maximum, whatever their own department."""
    return relational.max_value_matches(_worker(spark, base_dir), "department", departments,
                                        "salary", ["first_name", "salary", "department"])


DEPARTMENT_MAX_SALARY_MATCHES_SQL = """
SELECT DISTINCT first_name, salary, department FROM worker
WHERE salary IN (
  SELECT max(salary) FROM worker WHERE department IN ('HR', 'Admin', 'Account')
  GROUP BY department
)
"""


def equal_salary_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of different workers with equal salary."""
    return relational.pairs_with_equal(_worker(spark, base_dir), "salary", "worker_id",
                                       ["worker_id", "first_name", "salary"])


EQUAL_SALARY_PAIRS_SQL = """
SELECT a.worker_id, a.first_name, a.salary, b.worker_id AS partner_id
FROM worker a JOIN worker b ON a.salary = b.salary AND a.worker_id <> b.worker_id
"""


# ------------------------------------------------------------ titles

def _title(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title")


def title_holders(spark: SparkSession, base_dir: str, title: str = "Manager") -> DataFrame:
    """Distinct (worker_id, first_name, worker_title) of holders of ``title``."""
    w = _worker(spark, base_dir).select("worker_id", "first_name")
    t = _title(spark, base_dir).filter(F.col("worker_title") == title).select(
        "worker_ref_id", "worker_title").distinct()
    return (w.join(t, w["worker_id"] == t["worker_ref_id"], "inner")
            .select("worker_id", "first_name", "worker_title").distinct())


TITLE_HOLDERS_SQL = """
SELECT DISTINCT w.worker_id, w.first_name, t.worker_title
FROM worker w JOIN title t ON w.worker_id = t.worker_ref_id WHERE t.worker_title = 'Manager'
"""


def title_holder_names(spark: SparkSession, base_dir: str, title: str = "Manager") -> DataFrame:
    """Distinct (first_name, worker_title) of holders of ``title``: namesakes merge."""
    return title_holders(spark, base_dir, title).select("first_name", "worker_title").distinct()


TITLE_HOLDER_NAMES_SQL = """
SELECT DISTINCT w.first_name, t.worker_title
FROM worker w JOIN title t ON w.worker_id = t.worker_ref_id WHERE t.worker_title = 'Manager'
"""


def duplicate_title_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(worker_title, affected_from) combinations occurring more than once."""
    return relational.duplicate_groups(_title(spark, base_dir),
                                       ["worker_title", "affected_from"], "cnt")


DUPLICATE_TITLE_ROWS_SQL = """
SELECT worker_title, affected_from, count(*) AS cnt FROM title
GROUP BY worker_title, affected_from HAVING count(*) > 1
"""


def workers_without_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workers whose id appears in no title row."""
    return relational.without_match(_worker(spark, base_dir),
                                    _title(spark, base_dir).select("worker_ref_id"),
                                    "worker_id", "worker_ref_id")


WORKERS_WITHOUT_TITLE_SQL = """
SELECT * FROM worker w WHERE NOT EXISTS (SELECT 1 FROM title t WHERE t.worker_ref_id = w.worker_id)
"""


def worker_current_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each worker's latest title (largest affected_from, null dates lowest, ties by
    title ascending), or nulls when the worker holds none.

    The latest title per worker is a partial aggregate (``min_by`` over an
    ordering key), so a worker with very many title rows costs one row per
    task before the shuffle, and repeated title rows never add output rows.
    """
    t = _title(spark, base_dir)
    # Smaller key = preferred: later date first (null dates last), then title ascending.
    rank_key = F.struct(
        F.coalesce(-F.unix_micros(F.col("affected_from").cast("timestamp")),
                   F.lit(2**62).cast("long")).alias("d"),
        F.col("worker_title").alias("t"))
    latest = (t.groupBy("worker_ref_id")
              .agg(F.min_by(F.struct("worker_title", "affected_from"), rank_key).alias("__t"))
              .select("worker_ref_id", "__t.worker_title", "__t.affected_from"))
    w = _worker(spark, base_dir).select("worker_id", "first_name", "department")
    return (w.join(latest, w["worker_id"] == latest["worker_ref_id"], "left")
            .select("worker_id", "first_name", "department", "worker_title", "affected_from"))


WORKER_CURRENT_TITLE_SQL = """
WITH ranked AS (
  SELECT worker_ref_id, worker_title, affected_from,
         row_number() OVER (PARTITION BY worker_ref_id
                            ORDER BY affected_from DESC NULLS LAST, worker_title ASC NULLS FIRST) AS rn
  FROM title
)
SELECT w.worker_id, w.first_name, w.department, r.worker_title, r.affected_from
FROM worker w LEFT JOIN ranked r ON w.worker_id = r.worker_ref_id AND r.rn = 1
"""


def department_title_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct workers per (department, current title), both trimmed and upper-cased."""
    cur = worker_current_title(spark, base_dir)
    return (cur.select("worker_id",
                       F.upper(F.trim("department")).alias("department"),
                       F.upper(F.trim("worker_title")).alias("worker_title"))
            .groupBy("department", "worker_title")
            .agg(F.count_distinct("worker_id").alias("workers")))


DEPARTMENT_TITLE_MIX_SQL = """
WITH ranked AS (
  SELECT worker_ref_id, worker_title, affected_from,
         row_number() OVER (PARTITION BY worker_ref_id
                            ORDER BY affected_from DESC NULLS LAST, worker_title ASC NULLS FIRST) AS rn
  FROM title
)
SELECT upper(trim(w.department, ' ')) AS department, upper(trim(r.worker_title, ' ')) AS worker_title,
       count(DISTINCT w.worker_id) AS workers
FROM worker w LEFT JOIN ranked r ON w.worker_id = r.worker_ref_id AND r.rn = 1
GROUP BY 1, 2
"""


# ------------------------------------------------------------ two copies of the register

def workers_in_both_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct full rows present in both worker and worker_clone (null equals null)."""
    return _worker(spark, base_dir).intersect(read_table(spark, base_dir, "worker_clone"))


WORKERS_IN_BOTH_TABLES_SQL = "SELECT * FROM worker INTERSECT SELECT * FROM worker_clone"


def workers_only_in_worker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct full rows of worker with no identical row in worker_clone."""
    return _worker(spark, base_dir).subtract(read_table(spark, base_dir, "worker_clone"))


WORKERS_ONLY_IN_WORKER_SQL = "SELECT * FROM worker EXCEPT SELECT * FROM worker_clone"
