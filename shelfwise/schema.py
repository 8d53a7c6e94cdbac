"""Declared schemas and constraints of the lending model.

Parquet keeps column types but none of the relational constraints the
circulation system relied on (keys, uniqueness, references, row rules,
length limits).  They are declared here once, as data, and the quality and
ingest jobs turn each declaration into a set-based check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()

# Total of many money values: the type Spark gives sum(decimal(10,2)).
MONEY_TOTAL = T.DecimalType(20, 2)

# Stored copy statuses.
AVAILABLE = "available"
ON_LOAN = "on_loan"


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("category_id", LONG), ("name", STR)),
    "publishers": _struct(("publisher_id", LONG), ("name", STR)),
    "employees": _struct(("employee_id", LONG), ("name", STR), ("role", STR)),
    "authors": _struct(("author_id", LONG), ("name", STR)),
    "members": _struct(("member_id", LONG), ("name", STR), ("phone", STR), ("email", STR)),
    "books": _struct(
        ("book_id", LONG), ("title", STR), ("publication_year", INT),
        ("category_id", LONG), ("publisher_id", LONG),
    ),
    "book_authors": _struct(("book_id", LONG), ("author_id", LONG)),
    "copies": _struct(
        ("copy_id", LONG), ("copy_number", INT), ("status", STR), ("location", STR), ("book_id", LONG),
    ),
    "loans": _struct(
        ("loan_id", LONG), ("loan_date", DATE), ("due_date", DATE),
        ("member_id", LONG), ("copy_id", LONG), ("employee_id", LONG),
    ),
    "loan_returns": _struct(("return_id", LONG), ("return_date", DATE), ("loan_id", LONG)),
    "fines": _struct(("fine_id", LONG), ("amount", MONEY), ("paid", BOOL), ("return_id", LONG)),
    "desk_requests": _struct(
        ("seq", LONG), ("kind", STR), ("request_date", DATE), ("member_id", LONG),
        ("copy_id", LONG), ("employee_id", LONG), ("due_date", DATE), ("loan_id", LONG),
        ("fine_id", LONG),
    ),
    "copy_acquisitions": _struct(("copy_id", LONG), ("acquired_on", DATE)),
    "return_channels": _struct(("return_id", LONG), ("channel", STR)),
    # Made by the reservation batch, not part of an export.
    "reservations": _struct(
        ("reservation_id", LONG), ("reservation_date", DATE), ("member_id", LONG), ("copy_id", LONG),
    ),
}

# The eleven tables of the model proper; desk_requests is an input queue.
MODEL_TABLES: tuple[str, ...] = (
    "categories", "publishers", "employees", "authors", "members", "books",
    "book_authors", "copies", "loans", "loan_returns", "fines",
)
ALL_TABLES: tuple[str, ...] = MODEL_TABLES + ("desk_requests",)

# Primary key columns, in the order they are printed in a row key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "publishers": ("publisher_id",),
    "employees": ("employee_id",),
    "authors": ("author_id",),
    "members": ("member_id",),
    "books": ("book_id",),
    "book_authors": ("book_id", "author_id"),
    "copies": ("copy_id",),
    "loans": ("loan_id",),
    "loan_returns": ("return_id",),
    "fines": ("fine_id",),
    "desk_requests": ("seq",),
    "reservations": ("reservation_id",),
}


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    column: str
    parent: str
    parent_column: str


# Every reference of the model, named "<child table>.<column>".
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("books.category_id", "books", "category_id", "categories", "category_id"),
    ForeignKey("books.publisher_id", "books", "publisher_id", "publishers", "publisher_id"),
    ForeignKey("book_authors.book_id", "book_authors", "book_id", "books", "book_id"),
    ForeignKey("book_authors.author_id", "book_authors", "author_id", "authors", "author_id"),
    ForeignKey("copies.book_id", "copies", "book_id", "books", "book_id"),
    ForeignKey("loans.member_id", "loans", "member_id", "members", "member_id"),
    ForeignKey("loans.copy_id", "loans", "copy_id", "copies", "copy_id"),
    ForeignKey("loans.employee_id", "loans", "employee_id", "employees", "employee_id"),
    ForeignKey("loan_returns.loan_id", "loan_returns", "loan_id", "loans", "loan_id"),
    ForeignKey("fines.return_id", "fines", "return_id", "loan_returns", "return_id"),
    ForeignKey("reservations.member_id", "reservations", "member_id", "members", "member_id"),
    ForeignKey("reservations.copy_id", "reservations", "copy_id", "copies", "copy_id"),
)

# Unique rules besides the primary keys: (rule name, table, column).
UNIQUE_RULES: tuple[tuple[str, str, str], ...] = (
    ("members.email", "members", "email"),
    ("loan_returns.loan_id", "loan_returns", "loan_id"),
    ("fines.return_id", "fines", "return_id"),
)

# Columns that may hold nulls; every other model column is required.
NULLABLE: frozenset[tuple[str, str]] = frozenset({("fines", "paid")})

# What a column holds if a new row does not name it; an explicit null stays null.
DEFAULTS: dict[tuple[str, str], object] = {("fines", "paid"): False}

# Text length limits in characters.
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("authors", "name", 100),
    ("categories", "name", 50),
    ("publishers", "name", 100),
    ("members", "name", 100),
    ("members", "phone", 15),
    ("members", "email", 100),
    ("employees", "name", 100),
    ("employees", "role", 50),
    ("books", "title", 150),
    ("copies", "status", 20),
    ("copies", "location", 50),
)

# Row rules as Spark SQL predicates; a rule whose inputs are null passes.
ROW_RULES: tuple[tuple[str, str, str], ...] = (
    ("books.publication_year", "books", "publication_year >= 1000"),
    ("loans.due_date", "loans", "due_date >= loan_date"),
    ("fines.amount", "fines", "amount >= 0"),
)


def required_columns(table: str) -> list[str]:
    """Columns of a model table that must never be null."""
    return [f.name for f in SCHEMAS[table].fields if (table, f.name) not in NULLABLE]
