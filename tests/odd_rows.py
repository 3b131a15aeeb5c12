"""A small snapshot of edge cases. All data is synthetic, and the corrupted text is intentional."""

import json

from tests.builders import (
    ABSENT,
    DAY,
    HOUR,
    MINUTE,
    archive_file,
    archive_record,
    commit,
    item,
    message,
    page,
    raw,
    stored,
    tagged,
)

# Seconds from the builders' base timestamp to the start of daylight saving time in Tehran.
DST_TRANSITION = 20 * DAY + 14 * HOUR + 30 * MINUTE

EDGE_CASE_TEXTS = (
    "",
    " ",
    "  outer spaces #a ",
    "line\nbreak #a#b",
    "return\r\nand\rreturn",
    "tab\there",
    '"quoted" and "',
    '""',
    "back\\slash\\",
    '\\"both\\\\"',
    "\\N",
    "null",
    "#starts like a comment",
    "## a # x#b",
    "\x01controls\x1f",
    "nul\0inside \x85\uffff",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked\N{LINE SEPARATOR}\N{NO-BREAK SPACE}",
    "#شاخص_بورس\N{ZERO WIDTH NON-JOINER}ها #مُثبت #½٣ \N{ROCKET}",
    "long " * 9_000 + "#end",
)

EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "yesterday",
    "2022-02-30T10:00:00Z",
    "2022-03-01T24:00:00Z",
    "2022-03-01T05:59:60Z",
    "2022-03-01 06:00:00Z",
    "2022-03-01T06:00:00",
    "2022-03-01T06:00:00.5Z",
    "2022-03-01T06:00:00Z\n",
    "2022-03-01T09:30:00+03:30",
    "2022-02-28T22:00:00-08:00",
    "۲۰۲۲-۰۳-۰۱T۰۶:۰۰:۰۰Z",
)

EDGE_CASE_PERSIAN_TIMES = (
    None,
    "",
    "1400",
    "1400/1",
    "1401/01/01 00:00",
    "۱۴۰۰/۱۲/۱۰ ۰۹:۳۰",
    "1400/13/45x",
)

NON_OBJECT_PAYLOADS = (
    None,
    b"",
    b"null",
    b"7",
    b'"text"',
    b'[{"id":"1"}]',
    b'{"id":"1","content":"cu',
)
MALFORMED_PAYLOADS = (
    *NON_OBJECT_PAYLOADS,
    b'{"id":"1"} x',
    b"{'id':'1'}",
    b'{"id":"1","content":"\xff"}',
)


def build_edge_case_tables():
    raw_messages = _raw_messages()
    files = _archive_files()
    offsets = [row["log_offset"] for row in raw_messages]
    manifest_rows = [
        {**row, "batch_id": 1, "size_bytes": len(row["body"].encode())}
        for row in files[:-2]
    ]
    return {
        "feed_pages": _pages(),
        "raw_messages": raw_messages,
        "tagged_messages": _tagged_messages(),
        "consumer_offsets": [
            commit(offsets[30], committed=1),
            commit(offsets[5], committed=2),
            commit(offsets[9], committed=2),
            commit(offsets[9], committed=2),
            commit(2**40, consumer="archiver", topic="tagged_messages"),
            commit(1, consumer="tag_counter", topic="tagged_messages", partition=99),
            commit(1, topic="another_topic"),
        ],
        "archive_files": files,
        "archive_manifest": [
            *manifest_rows[1:],
            manifest_rows[1],
            {**manifest_rows[0], "size_bytes": 1},
            {**manifest_rows[0], "file_name": "lost.csv"},
        ],
        "stored_posts": _stored_posts(),
    }


def _items():
    return [
        *(item(f"1{i}", content=text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            item(f"2{i}", sendTime=timestamp)
            for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
        ),
        *(
            item(f"3{i}", sendTimePersian=timestamp)
            for i, timestamp in enumerate(EDGE_CASE_PERSIAN_TIMES)
        ),
        *(item(post_id) for post_id in (None, ABSENT, 41, "", " ", " 42", "42", "42 ")),
        *(item("43", content=content) for content in (None, ABSENT, 5, {"a": [1]})),
        item("44", senderName=ABSENT, type=ABSENT),
        item("45", senderName=None, senderUsername=None, type=None),
        item("46", senderName=7, senderUsername="U1", type=True),
        item("47", senderName="", senderUsername=""),
        *(
            item(post_id, senderName=post_id)
            for post_id in (-5, 1.5, 10**25, True, ["48"])
        ),
    ]


def _pages():
    images = (None, "", 0, False, [], {}, "picture", {"url": "x"})
    return [
        page([*_items(), None, 3, "text", [item()]]),
        page([item(f"5{i}", image=image) for i, image in enumerate(images)], HOUR),
        page([item("60", content="edited #b")], 3 * HOUR),
        page([item("60", content="first #a"), item("60", content="second")], 2 * HOUR),
        page(json.dumps({"items": [item("61", likeCount="7")]}, indent=2), 2 * HOUR),
        page([], 2 * HOUR),
        *(page([item("62")], status=status) for status in (None, 500)),
        *(
            page(body)
            for body in (None, "", "<html>", "[]", "{}", '{"items":{}}', '{"items":[{')
        ),
    ]


def _raw_messages():
    like_counts = (3, "12", "007", None, -1, 1.5, "x", 10**9, "۱۲", True)
    parent_ids = {
        "71": "70",
        "72": "71",
        "73": "72",
        "74": "74",
        "75": "76",
        "76": "75",
        "77": "76",
    }
    return [
        *(message({**post, "raw-data": post}) for post in _items()),
        *(message(value) for value in MALFORMED_PAYLOADS),
        *(raw("63", payload=payload) for payload in (ABSENT, [], "text", {})),
        message(
            item("64", extra=[1], hashtags="stale", **{"raw-data": None}),
            log_partition=1,
        ),
        *(
            raw(f"65{i}", content="#liked #liked", payload={"likeCount": count})
            for i, count in enumerate(like_counts)
        ),
        *(
            raw(post_id, payload={"parentId": parent_id})
            for post_id, parent_id in parent_ids.items()
        ),
        raw("78", payload={"parentId": 71}),
        raw("79", 5, {"parentId": "S"}, senderUsername="u2"),
        raw("81", payload={"parentId": "79"}, sendTime=None),
        raw("9-1", payload={"client": {"kind": "web"}, "verified": True, "files": []}),
        raw(
            "93-1",
            payload={"client": "web", "verified": "true", "files": {}, "parentId": 7},
        ),
        *(raw("80", send_time) for send_time in (-10 * MINUTE, -599, 0, 1, 30 * DAY)),
    ]


def _tagged_messages():
    tag_values = (ABSENT, None, "a", [], [None], ["", "a", None, "a", "A"], [1, "a,b"])
    delays = (-1, 1, DAY, DAY + 1, 3 * DAY)
    return [
        *(message({**post, "hashtags": ["a"]}) for post in _items()),
        *(message(value) for value in MALFORMED_PAYLOADS),
        *(
            tagged(f"8{copy_index}{i}", HOUR, tags)
            for i, tags in enumerate(tag_values)
            for copy_index in range(3)
        ),
        *(
            tagged("80", 0, ["a"], logged=i * 9 * HOUR, content=text, senderName=text)
            for i, text in enumerate("xxyxX")
        ),
        *(
            tagged(f"9{delay}", 2 * HOUR, ["late"], logged=2 * HOUR + delay)
            for delay in delays
        ),
        *(
            tagged(f"91{n}", 3 * HOUR + 100 * n, ["new"], senderUsername="u2")
            for n in range(9)
        ),
        *(
            tagged(f"92{n}", 5 * HOUR + n, senderUsername="u3")
            for n in (0, 1_800, 3_601)
        ),
        *(tagged(f"93{n}", DST_TRANSITION + 400 * n, ["night"]) for n in range(-8, 20)),
        message({}),
        message(dict(zip(item(), item()))),
        *(
            tagged(f"96{n}", 9, ["old"], sendTime="1969-12-31T23:59:59Z")
            for n in range(3)
        ),
        message(
            item("94", hashtags=[]), msg_key=b"other", log_partition=1, log_offset=2**33
        ),
        message(
            item("95", hashtags=[]), msg_key=None, log_partition=1, log_offset=2**33 + 5
        ),
    ]


def _archive_files():
    quoted_field = r'"tab	quote \" backslash \\ and' + '\nbreak"'
    return [
        archive_file(
            "b.csv",
            archive_record("100", quoted_field),
            archive_record("100", "second"),
        ),
        archive_file(
            "a.csv", archive_record("100", "later"), archive_record("S"), written=5
        ),
        archive_file(
            "_c.csv",
            archive_record("101", "back\\slash"),
            archive_record("101 ", " x "),
        ),
        archive_file("d.csv", *[archive_record("102", "", "never", "a,b")] * 2),
        archive_file(
            "e.csv", archive_record(""), archive_record('""'), "too\tfew\n", "\n"
        ),
        archive_file(
            "f.csv", archive_record("103", tags="a\tninth"), archive_record("#104")
        ),
        archive_file("g.csv", archive_record("105"), '106\t"cut inside\nquotes'),
        archive_file("h.csv", '107\t"cut after a backslash\\'),
        archive_file("i.csv", archive_record("108", tags="a,b")[:-2]),
        archive_file(
            "j.csv", archive_record("111", "nul\0and\rreturn"), archive_record("\0x")
        ),
        archive_file("k.csv", archive_record("112", tags='"')[:-1]),
        archive_file("header-only.csv"),
        archive_file("empty.csv", header=""),
        archive_file(
            "uncommitted.csv", archive_record("109", "\\N", "2022-03-21T20:30:00Z")
        ),
        archive_file("leftover.csv.tmp", archive_record("110")),
    ]


def _stored_posts():
    many_tags = ",".join(f"t{i}" for i in range(70))
    tag_variants = (
        "Bank,bank",
        "BANK",
        "علي",
        "علی",
        "كد١",
        "کد۱",
        "ـ",
        "ــ",
        "\N{ROCKET},ﻻ",
    )
    duplicate_posts = [
        ("v1", 0),
        ("v2", 600),
        ("v3", 1_200.5),
        ("v3", 4_800.5),
        ("V1", 8_401),
    ]
    return [
        *(
            stored(content=text, hashtags="a", sender_name=text)
            for text in (None, *EDGE_CASE_TEXTS)
        ),
        *(
            stored(send_time_persian=timestamp)
            for timestamp in (*EDGE_CASE_PERSIAN_TIMES, "1400/12/10 09:31")
        ),
        *(
            stored("u2", HOUR, tags)
            for tags in ("", ",", "a,,b", "a,a,b", " a", "b,a", *tag_variants)
        ),
        *(
            stored(sender, send_time, "a,c")
            for sender in (None, "", "U1")
            for send_time in (None, 0.000_001)
        ),
        *(
            stored("u3", day * DAY, many_tags, post_type="quote")
            for day in (-30, -29, 12)
        ),
        *(
            stored("u4", day * DAY / 2, "daily", content="same old")
            for day in range(-24, 30)
        ),
        *(
            stored(f"w{n}", DST_TRANSITION + n, "\N{ROCKET},ﻻ", post_type=None)
            for n in range(-2, 4)
        ),
        *(
            stored(sender, send_time, "pump", content=text)
            for sender, send_time in duplicate_posts
            for text in ("buy #pump", " buy\t\n#pump ")
        ),
        stored("u5", -55 * 365 * DAY + 0.5, "a"),
        stored("u5", 70 * 365 * DAY, "a"),
        stored(post_id="S"),
        stored(post_id="100", sent=None, send_time_persian="1401/01/02 00:30"),
        stored(post_id="scrap of\ttext ", sent=None, sender=None, content=None),
        stored(post_id="9-1", sent=2 * HOUR, hashtags="late"),
        stored(post_id="93-1", content="stale"),
    ]
