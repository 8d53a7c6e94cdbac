"""Lookups that SQL text can call, for one id or for a column of ids.

``register_lookups`` declares them in a session::

    SELECT seq, member_loans(member_id), owes_fines(member_id) FROM desk_requests
    SELECT all_fines()

Each is a SQL function over a view with one row per member, so a call on a column
becomes a join and no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.plans import members
from shelfwise.sources.tables import Tables

# Name, parameters, type and body of each function.
LOOKUPS = (
    ("member_loans", "id BIGINT", "BIGINT",
     "SELECT coalesce(max(loan_count), 0) FROM member_loan_counts WHERE member_id = member_loans.id"),
    ("owes_fines", "id BIGINT", "BOOLEAN",
     "SELECT coalesce(bool_or(has_unpaid_fines), false) FROM members_owing WHERE member_id = owes_fines.id"),
    ("all_fines", "", "DECIMAL(20, 2)", "SELECT max(total) FROM total_fines"),
)


def register_tables(lib: Tables) -> None:
    """Make every table of a snapshot a temporary view under its own name."""
    for name in lib:
        lib[name].createOrReplaceTempView(name)


def register_lookups(spark: SparkSession, lib: Tables) -> None:
    """Declare the lookups, and the views they read, for the tables of a snapshot.

    ``member_loans`` counts a member's loans, returned ones included;
    ``owes_fines`` tells whether any of their fines is unpaid; ``all_fines`` adds
    up all fines.  An unknown or null id has no loans and owes nothing.
    """
    for view in (members.member_loan_counts, members.members_owing, members.total_fines):
        view(lib).createOrReplaceTempView(view.__name__)
    for name, parameters, kind, body in LOOKUPS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {kind} RETURN ({body})")
