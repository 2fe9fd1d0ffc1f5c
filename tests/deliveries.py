"""Made-up article deliveries for tests (invented text, not real articles)."""

import datetime

SCHEMA = "path string, content binary, length bigint, modified timestamp, ingested timestamp"


def ts(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day, hours=hour)


def delivery(path: str, data: bytes | str | None, modified: int, ingested: int, length: int | None = -1):
    raw = data.encode("utf-8") if isinstance(data, str) else data
    if length == -1:
        length = None if raw is None else len(raw)
    return (path, None if raw is None else bytearray(raw), length, ts(modified), ts(ingested))


def odd_deliveries():
    """Deliveries covering the shapes the readers must handle."""
    return [
        delivery("corpus/raw/train/1_bom", "\ufeffНе так, і не для нас.", 1, 2),
        delivery("corpus/raw/train/1_crlf", "Перший рядок\r\nДругий\rТретій\n", 1, 2),
        delivery("corpus/raw/train/2_two lines+x", "Це те, що на часі\n\nкінець", 3, 4),
        delivery("corpus/raw/test/12_empty", "", 1, 1),
        delivery("corpus/raw/test/3_bad", b"\xff\xfe\x00bad", 1, 1),
        delivery("corpus/raw/test/4_cut", "Обрізаний текст", 1, 1, length=99),
        delivery("corpus/raw/test/5_lost", None, 1, 1, length=None),
        delivery("corpus/raw/test/nolabel", "Без мітки тут", 1, 1),
        # an edited version, its exact repeat, and a late delivery of an older version
        delivery("corpus/raw/train/7_edit", "стара версія", 1, 2),
        delivery("corpus/raw/train/7_edit", "нова версія не та", 5, 6),
        delivery("corpus/raw/train/7_edit", "нова версія не та", 5, 6),
        delivery("corpus/raw/train/7_edit", "зовсім стара", 0, 30),
        # a newer version that cannot be read replaces a readable one
        delivery("corpus/raw/train/8_broken", "добрий текст", 1, 2),
        delivery("corpus/raw/train/8_broken", b"\xc3\x28", 4, 5),
    ]
