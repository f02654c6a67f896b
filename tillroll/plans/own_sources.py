"""The report job over tables of other shapes: join keys given by hand, or found in sources of any order and spelling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_typed_table
from tillroll.operators.joins import chain_from, folded_name
from tillroll.plans import sqltext
from tillroll.plans.report_job import DETAIL, Source, read_report, run_report_job
from tillroll.plans.reports import Roles
from tillroll.session import fresh_folder
from tillroll.sources.tables import read_table
from tillroll.sources.versions import Versions

ORDER_TABLES = ("lineitem", "orders", "customer", "supplier")
# The supplier is a column of the first table, not of the one joined before it.
ORDER_KEYS = (("l_orderkey", "o_orderkey"), ("o_custkey", "c_custkey"), ("l_suppkey", "s_suppkey"))
ORDER_ROLES = Roles(category="c_mktsegment", seller="s_name", price="l_extendedprice", quantity="l_quantity", total=None, date="o_orderdate")


def written_detail(spark: SparkSession, root: str, roles: Roles) -> DataFrame:
    """The latest detail report under ``root``, as it was written."""
    schema = f"`{roles.seller}` string, `{roles.category}` string, sum double, count bigint, max double"
    return read_report(spark, Versions(spark, root).path(DETAIL), schema)


def own_key_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make all reports on order lines, whose tables share no column names, and return the detail report."""
    root = fresh_folder(spark, "order-reports")
    sources = [Source(t, read_table(spark, tables_dir, t, spread=t == ORDER_TABLES[0]), clean_typed_table) for t in ORDER_TABLES]
    run_report_job(spark, sources, ORDER_ROLES, root, keys=ORDER_KEYS)
    return written_detail(spark, root, ORDER_ROLES)


def report_in_any_order(spark: SparkSession, tables: Mapping[str, DataFrame], primary: str, roles: Roles, root: str) -> DataFrame:
    """Make all reports from typed tables and return the detail report.

    The tables may come in any order and spell a column's name each in its own way, and ``roles`` in yet another.
    """
    order, keys = chain_from({name: table.columns for name, table in tables.items()}, primary)
    spelled = {folded_name(c): c for name in reversed(order) for c in tables[name].columns}
    spelled |= {folded_name(left): left for left, _ in keys}
    columns = {role: spelled.get(folded_name(c), c) for role, c in asdict(roles).items() if c and role != "date_format"}
    found = replace(roles, **columns)
    run_report_job(spark, [Source(name, tables[name], clean_typed_table) for name in order], found, root, keys=keys)
    return written_detail(spark, root, found)


def _table_sql(name: str, texts: tuple[str, ...], numbers: tuple[str, ...]) -> str:
    cells = [f"{sqltext.clean(c)} AS {c}" for c in texts] + [f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in numbers]
    return f"(SELECT DISTINCT * REPLACE ({', '.join(cells)}) FROM {name})"


OWN_KEY_REPORT_RUN_SQL = f"""SELECT s_name, c_mktsegment, {sqltext.money_sum('l_extendedprice')} AS sum,
  count(l_extendedprice) AS count, max(l_extendedprice) AS max
FROM {_table_sql('lineitem', ('l_returnflag', 'l_linestatus'), ('l_quantity', 'l_extendedprice', 'l_discount', 'l_tax'))}
LEFT JOIN {_table_sql('orders', ('o_orderstatus', 'o_orderpriority'), ('o_totalprice',))} ON l_orderkey = o_orderkey
LEFT JOIN {_table_sql('customer', ('c_name', 'c_mktsegment'), ('c_acctbal',))} ON o_custkey = c_custkey
LEFT JOIN {_table_sql('supplier', ('s_name',), ('s_acctbal',))} ON l_suppkey = s_suppkey
WHERE s_name IS NOT NULL AND c_mktsegment IS NOT NULL GROUP BY ALL"""
