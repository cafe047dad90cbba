"""Builders for small test tables. All names, texts and links used in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chatlens import History
from chatlens.schemas import CHATS, MESSAGES, USERS, Table

_ATTRIBUTE = pa.struct({"kind": pa.string(), "file_name": pa.string()})
_MEDIA = pa.struct(
    {
        "kind": pa.string(),
        "document": pa.struct({"attributes": pa.list_(_ATTRIBUTE)}),
        "webpage": pa.struct({"kind": pa.string(), "url": pa.string()}),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NOON = datetime(2023, 1, 2, 12)

PHOTO = {"kind": "MessageMediaPhoto"}
VIDEO_ATTRIBUTE = {"kind": "DocumentAttributeVideo"}

parse_datetime = datetime.fromisoformat


def arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing values are null; naive datetimes are UTC."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES.get(data_type, _MEDIA)
            for column, data_type in table.columns.items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_folder(folder: Path, tables: Mapping[Table, Iterable]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), folder / f"{table.name}.parquet")
    return folder


def make_history(
    spark: SparkSession,
    messages,
    chats=((1, "Club"),),
    users=((1, "Ann", "Lee"),),
    **time_options,
) -> History:
    return History.of(
        make_df(spark, MESSAGES, messages),
        make_df(spark, CHATS, chats),
        make_df(spark, USERS, users),
        **time_options,
    )


def message(
    message_id: int, chat: int = 1, sender: int = 1, sent: datetime = NOON, **columns
) -> dict:
    return {
        "id": message_id,
        "send_date": sent,
        "chat_id": chat,
        "sender_user_id": sender,
        **columns,
    }


def text_message(message_id: int, text: str | None, **columns) -> dict:
    return message(message_id, content_type="messageText", message_text=text, **columns)


def fetch_record(fetch_id: int, fetched_at: datetime = NOON, **columns) -> dict:
    return {"fetch_id": fetch_id, "fetched_at": fetched_at, **columns}


def payload(
    message_id: int,
    chat: int = 1,
    sender: int = 1,
    sent: datetime = NOON,
    text: str = "hello",
) -> str:
    epoch_seconds = (sent - datetime(1970, 1, 1)).total_seconds()
    content = {"@type": "messageText", "text": {"text": text}}
    return json.dumps(
        {
            "id": message_id,
            "date": epoch_seconds,
            "chat_id": chat,
            "sender_user_id": sender,
            "content": content,
        }
    )


def group_records(*payloads: str | None) -> list[dict]:
    return [
        fetch_record(fetch_id, payload=raw_payload)
        for fetch_id, raw_payload in enumerate(payloads)
    ]


def post(
    fetch_id: int,
    message_id: int,
    media: dict | None = None,
    chat: int = 1,
    sent: datetime = NOON,
    text="",
) -> dict:
    return fetch_record(
        fetch_id, id=message_id, channel_id=chat, date=sent, message=text, media=media
    )


def document(*attributes: dict | None) -> dict:
    return {
        "kind": "MessageMediaDocument",
        "document": {"attributes": list(attributes)},
    }


def filename_attribute(file_name: str | None) -> dict:
    return {"kind": "DocumentAttributeFilename", "file_name": file_name}


def web_page(url: str | None, kind: str = "WebPage") -> dict:
    return {"kind": "MessageMediaWebPage", "webpage": {"kind": kind, "url": url}}


def write_files(root: Path, files: Mapping[str, bytes]) -> Path:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_current_export(store_dir: Path) -> dict[str, bytes]:
    """Read the files of the export referenced by the store's ``CURRENT`` pointer."""
    return read_file_tree(
        store_dir / "exports" / (store_dir / "exports/CURRENT").read_text()
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
