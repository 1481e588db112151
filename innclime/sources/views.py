"""Persistent SQL views over file-backed topics."""

from collections.abc import Sequence

from innclime.functions.dates import parse_date_sql
from innclime.functions.wire import CORRUPT_RECORD_COLUMN, well_formed_pattern
from innclime.schemas import WireFormat
from innclime.sources.topics import FolderTopic


def create_topic_view(
    name: str, topic: FolderTopic, fields: WireFormat, date_columns: Sequence[str] = ()
) -> None:
    """Create a catalog view of the topic's well-formed records, with a typed column per field.

    The view stores no data and lists files on every query, so new records appear immediately and
    dropping it is safe. With a metastore it persists across runs; otherwise it is available to all
    sessions of this process. Columns in ``date_columns`` are parsed as dates.
    """
    if not topic.log.segments():
        topic.mirror(topic.read())
    schema = ", ".join(f"`{field.name}` {field.type}" for field in fields)
    column_exprs = {field.column: f"parsed.{field.name}" for field in fields}
    column_exprs |= {
        column: parse_date_sql(column_exprs[column]) for column in date_columns
    }
    location = topic.log.folder.qualified_path().replace("`", "``")
    topic.log.folder.spark.sql(
        f"""CREATE OR REPLACE VIEW {".".join(map(_quote_identifier, name.split(".")))} AS
        SELECT {", ".join(f"{expr} AS {column}" for column, expr in column_exprs.items())}
        FROM (SELECT explode(array(from_json(msg_value, '{schema}, {CORRUPT_RECORD_COLUMN} string',
                                   map('columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')))) AS parsed
              FROM parquet.`{location}/batch=*/*.parquet`
              WHERE msg_value RLIKE r'{well_formed_pattern(fields)}')
        WHERE parsed.{CORRUPT_RECORD_COLUMN} IS NULL"""
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
