"""Plain-Python versions of the jobs, written straight from their definitions.

They run on small tables read with pyarrow and serve as the expected results
for jobs that SQL cannot state (zip archives, XML feeds, substring search).
"""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from datetime import datetime, timezone

import pyarrow.parquet as pq

from pulsewire.sources.archives import EVENT_COLUMNS, MISSING_TOKENS, NUMERIC_COLUMNS

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace(" ", "T").replace("Z", "+00:00")
    m = re.match(r"(.*[+-])(\d{2})(\d{2})$", t)
    if m and ":" not in t[-5:]:
        t = f"{m.group(1)}{m.group(2)}:{m.group(3)}"
    elif re.search(r"[+-]\d{2}$", t):
        t += ":00"
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def records(tables_dir: str) -> list[dict]:
    out = []
    for r in rows(tables_dir, "poll_lines"):
        line = r["line"]
        if line.strip() == "":
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = {}
        def s(v):
            if v is None:
                return None
            return v if isinstance(v, str) else json.dumps(v)
        out.append({"batch_file": r["batch_file"], "line_no": r["line_no"],
                    "written_at": r["written_at"], "source": s(obj.get("source")),
                    "title": s(obj.get("title")), "url": s(obj.get("url")),
                    "ts": parse_ts(obj.get("ts"))})
    return out


def archive_text_lines(tables_dir: str) -> dict[str, list[str] | None]:
    first: dict[str, dict] = {}
    for r in rows(tables_dir, "event_archives"):
        u = r["archive_url"]
        if u not in first or r["fetched_at"] < first[u]["fetched_at"]:
            first[u] = r
    out = {}
    for u, r in first.items():
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                text = zf.read(zf.infolist()[0]).decode("utf-8", errors="replace")
        except Exception:
            out[u] = None
            continue
        pieces = text.split("\n")
        if pieces and pieces[-1] == "":
            pieces.pop()
        out[u] = pieces
    return out


def split_fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter="\t", quotechar='"'))


def world_events(tables_dir: str) -> list[dict]:
    out = []
    for u, lines in archive_text_lines(tables_dir).items():
        for no, line in enumerate(lines or [], start=1):
            if line.strip("\r\n") == "":
                continue
            fields = split_fields(line)
            if len(fields) > len(EVENT_COLUMNS):
                continue
            fields = fields + [None] * (len(EVENT_COLUMNS) - len(fields))
            ev = {"archive_url": u, "line_no": no}
            for name, v in zip(EVENT_COLUMNS, fields):
                if v is not None and v in MISSING_TOKENS:
                    v = None
                if name in NUMERIC_COLUMNS:
                    v = float(v) if v is not None and NUMBER.match(v) else None
                ev[name] = v
            out.append(ev)
    return out


def norm_name(v):
    if v is None:
        return None
    s = v.strip()
    return s.lower() if len(s) > 2 else None


def entity_names(events: list[dict]) -> set[str]:
    return {n for e in events for n in (norm_name(e[c]) for c in
            ("Actor1Name", "Actor2Name", "ActionGeo_FullName")) if n}


def _strip_ns(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse_rfc822(text):
    from email.utils import parsedate_to_datetime
    if text is None:
        return None
    try:
        d = parsedate_to_datetime(text.strip())
    except (TypeError, ValueError, IndexError):
        return None
    if d is None or d.tzinfo is None:
        return None
    return d.astimezone(timezone.utc).replace(tzinfo=None, microsecond=0)


def feed_documents(tables_dir: str):
    """(fetch row, kind, entries) per fetch; entries are (title, url, ts, stated time, id)."""
    import xml.etree.ElementTree as ET
    out = []
    for r in rows(tables_dir, "feed_fetches"):
        body, kind, entries = r["body"], None, []
        try:
            root = ET.fromstring(body.encode("utf-8")) if body else None
        except ET.ParseError:
            root = None
        if root is not None and _strip_ns(root.tag) == "rss" and root.find("channel") is not None:
            kind = "rss"
            for it in root.find("channel").findall("item"):
                get = lambda n: (it.find(n).text if it.find(n) is not None else None)
                ts = parse_rfc822(get("pubDate"))
                entries.append(((get("title") or "").strip(), (get("link") or "").strip(),
                                ts or r["fetched_at"], ts, (get("guid") or "").strip()))
        elif root is not None and _strip_ns(root.tag) == "feed":
            kind = "atom"
            for it in [e for e in root if _strip_ns(e.tag) == "entry"]:
                kids = {}
                links = []
                for c in it:
                    t = _strip_ns(c.tag)
                    if t == "link":
                        links.append(c)
                    else:
                        kids.setdefault(t, c.text)
                href = next((l.get("href") for l in links if l.get("rel") in (None, "alternate")), None)
                ts = parse_ts((kids.get("published") or "").strip())
                entries.append(((kids.get("title") or "").strip(), (href or "").strip(),
                                ts.replace(microsecond=0) if ts else r["fetched_at"],
                                ts and ts.replace(microsecond=0), (kids.get("id") or "").strip()))
        out.append((r, kind, entries))
    return out
