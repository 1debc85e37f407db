"""Headed CSV export and import that round-trips every value.

The files follow the common convention that an unquoted empty field is NULL
and a quoted empty field (``""``) is the empty string.  Leading and trailing
blanks are kept, text with delimiters, quotes or line breaks is quoted (quotes
doubled), and timestamps carry microseconds and a UTC offset, so reading a
folder back with the table's schema gives exactly the rows that were written.
Writers refuse an existing folder so an export never replaces another one.

Reading uses multi-line parsing, so each part file is parsed by one task; a
large export is therefore written as many part files of bounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.spec import LOAN_APPLICATIONS_SCHEMA

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands in for a quoted empty field while parsing; a NUL character never
# occurs in the text this library writes out from tables of applications.
_EMPTY_MARK = "\u0000empty\u0000"

#: Rows of a part file at most, so that one task can read it however large the export is.
ROWS_PER_FILE = 250_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` as headed CSV part files into ``path``; fail if it exists by default."""
    df.write.mode(mode).options(**_COMMON, nullValue="", emptyValue='""', lineSep="\n",
                                  maxRecordsPerFile=str(rows_per_file)).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer_schema: bool = False, check_header: bool = False) -> DataFrame:
    """Read headed CSV, such as a folder written by :func:`write_csv`.

    With ``schema`` the types are applied as declared; without it every column
    is read as text named by the header line, unless ``infer_schema`` asks
    Spark to infer types (an extra pass over the files, meant for exploration).
    ``check_header`` fails on a file whose header line differs from ``schema``.
    """
    reader = spark.read.options(**_COMMON, multiLine="true", nullValue="", emptyValue=_EMPTY_MARK,
                                mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", str(not check_header).lower())
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    fixes = {f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df


# Header names of application CSV files in the original upstream layout, and the
# table columns they load into.
APPLICATION_CSV_HEADERS = {
    "Loan_ID": "loan_id",
    "Gender": "gender",
    "Married": "married",
    "Dependents": "dependents",
    "Education": "education",
    "Self_Employed": "self_employed",
    "ApplicantIncome": "applicant_income",
    "CoapplicantIncome": "coapplicant_income",
    "LoanAmount": "loan_amount",
    "Loan_Amount_Term": "loan_amount_term",
    "Credit_History": "credit_history",
    "Property_Area": "property_area",
    "Loan_Status": "loan_status",
}


def read_application_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read application CSV files with the upstream headers (``Loan_ID``, ``ApplicantIncome``, ...).

    Columns are typed by the table schema and renamed to the table's names;
    ``Loan_Status`` is optional (files of applications awaiting a decision
    lack it).  Columns may stand in any order, the same in every file of a
    folder.  Text is kept exactly as written, ``3+`` included; an empty field is
    NULL and a quoted empty field the empty text.
    """
    types = {f.name: f.dataType for f in LOAN_APPLICATIONS_SCHEMA.fields}
    header = spark.read.option("header", "true").csv(path).columns
    unknown = [h for h in header if h not in APPLICATION_CSV_HEADERS]
    if unknown:
        raise ValueError(f"unexpected CSV columns: {unknown}")
    schema = T.StructType([T.StructField(h, types[APPLICATION_CSV_HEADERS[h]]) for h in header])
    df = read_csv(spark, path, schema, check_header=True)
    return df.select(*[F.col(h).alias(APPLICATION_CSV_HEADERS[h]) for h in header])
