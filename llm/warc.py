"""Derives metadata and plain-text conversion records from WARC responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.frames import annotate

#: What begins a part without visible text, and what ends it.
_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.IGNORECASE)
_HIDDEN_ENDS = {
    name: re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.IGNORECASE)
    for name in ("!--", "script", "style", "noscript", "template", "head")
}
_BREAK = re.compile(
    r"</?(?:p|br|div|title|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*>", re.IGNORECASE
)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.IGNORECASE), re.compile(r"</title\s*>", re.IGNORECASE)
_ANCHOR = re.compile(r"<a\b[^>]*", re.IGNORECASE)
_HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

_RECORD = "array<struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, headers: array<struct<name: string, value: string>>, block: string>>"
_ARROW_RECORD = pa.list_(
    pa.struct(
        [(n, pa.string()) for n in ("warc_type", "record_id", "refers_to", "target_uri")]
        + [("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("block", pa.string())]
    )
)


def digest(block: bytes) -> str:
    """A block's digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; without a blank line all of it is header."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]
    return status, headers, body


def _without_hidden(page: str) -> str:
    """page with a blank for each comment, script and the like; one that doesn't end stays.

    An end that is missing once is missing for all that follow, so none is looked for twice.
    """
    kept, copied, at, endless = [], 0, 0, set()
    while begin := _HIDDEN.search(page, at):
        name, at = (begin[1] or begin[2]).lower(), begin.end()
        if name in endless:
            continue
        if end := _HIDDEN_ENDS[name].search(page, at):
            kept += [page[copied : begin.start()], " "]
            copied = at = end.end()
        else:
            endless.add(name)
    return "".join([*kept, page[copied:]])


def page_title(page: str) -> str | None:
    """The first title of an HTML page."""
    begin = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = _TITLE_END.search(page, begin.end()) if begin else None
    return html.unescape(page[begin.end() : end.start()]).strip() if end else None


def page_links(page: str) -> list[str]:
    """Where the links of an HTML page lead, in order."""
    found = (_HREF.search(page, *tag.span()) for tag in _ANCHOR.finditer(page))
    return [html.unescape(link[1]) for link in found if link]


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    page = _without_hidden(page)
    last = page.rfind(">") + 1  # no tag ends beyond
    text = _TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def derive(record_id: str, target_uri: str, date: str, block: bytes) -> list[dict]:
    """The metadata and the conversion record of one response, each naming it and the other."""
    status, headers, body = split_response(block)
    content_type = next((v for k, v in headers if k.lower() == "content-type"), "")
    charset = _CHARSET.search(content_type)
    try:
        page = body.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        page = body.decode("utf-8", errors="replace")
    markup = "html" in content_type.lower() or not content_type
    source = {
        "status": status,
        "headers": [list(h) for h in headers],
        "block_digest": digest(block),
        "payload_digest": digest(body),
        "payload_length": len(body),
        "title": page_title(page) if markup else None,
        "links": page_links(page) if markup else [],
    }
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>" for kind in ("metadata", "conversion")}
    records = []
    for kind, other, mime, text in (
        ("metadata", "conversion", "application/json", json.dumps(source, ensure_ascii=False)),
        ("conversion", "metadata", "text/plain; charset=utf-8", page_text(page) if markup else page),
    ):
        data = text.encode("utf-8", errors="replace")
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": record_id,
            "WARC-Concurrent-To": ids[other],
            "WARC-Target-URI": target_uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(data),
            "Content-Type": mime,
            "Content-Length": str(len(data)),
        }
        records.append(
            {
                "warc_type": kind,
                "record_id": ids[kind],
                "refers_to": record_id,
                "target_uri": target_uri,
                "headers": [{"name": k, "value": v} for k, v in fields.items()],
                "block": data.decode(),
            }
        )
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for each response (record_id, target_uri, date, block).

    A conversion record holds the page's text, a metadata record (JSON) the
    response's status, headers and digests with the page's title and links.
    Ids follow from the response's id, so a repeated run gives the same
    records, and repeated responses give repeated ones.  Null fields count as
    empty; bytes that don't fit the declared character set are replaced.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(*(batch.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "block")), strict=True)
        return [pa.array([derive(i or "", u or "", d or "", b or b"") for i, u, d, b in rows], _ARROW_RECORD)]

    rows = responses.select("record_id", "target_uri", F.col("date").cast("string"), F.col("block").cast("binary"))
    return annotate(rows, f"records {_RECORD}", run, []).select(F.inline("records"))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files, one per task."""
    fields = F.array_join(F.transform("headers", lambda h: F.concat(h["name"], F.lit(": "), h["value"])), "\r\n")
    record = F.concat(F.lit("WARC/1.0\r\n"), fields, F.lit("\r\n\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
