import random
from collections import Counter

from quilha.llm import warc
from quilha.llm.warc import damaged_gaps, read_archives, salvage, write_archives


def read_back(spark, folder):
    return read_archives(spark, folder).collect()


def page_of(headers, name="warc-record-id"):
    return headers[name][len("<urn:page:") : -1] if name in headers else None


def test_pages_come_back_whole(spark, workdir):
    long = "é水\r\n\r\nWARC/1.1 " * 40_000
    pages = [(3, "http://a/b c\r\nX: y", "same"), (1, None, "same"), (2, "u", "same"), (4, "u", None), (5, "u", ""),
             (6, "u", long), (7, "u", "WARC/1.1\r\n\r\n"), (7, "u", "WARC/1.1\r\n\r\n"), (None, "u", "same"), (-8, "u", "x\0y")]
    rows = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, id int")
    write_archives(rows.repartition(3), f"{workdir}/a")
    found = read_back(spark, f"{workdir}/a")
    assert all(r.headers is not None for r in found)
    kinds = Counter((page_of(r.headers), r.headers["warc-type"], page_of(r.headers, "warc-refers-to")) for r in found)
    assert kinds == Counter({
        ("1", "response", None): 1, ("2", "revisit", "1"): 1, ("3", "revisit", "1"): 1, ("", "response", None): 1,
        ("4", "response", None): 1, ("5", "revisit", "4"): 1, ("6", "response", None): 1, ("7", "response", None): 2,
        ("-8", "response", None): 1})
    html = {str(k if k is not None else ""): (h or "").encode() for k, _, h in pages}
    for r in found:
        own = html[page_of(r.headers)]
        assert r.payload_bytes == len(own)
        assert r.headers["warc-payload-digest"] == "sha1:" + warc.payload_digest(own)
        assert r.payload == (own if r.headers["warc-type"] == "response" else b"")


def test_small_payloads_are_never_revisits(spark, workdir):
    write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                         "page_id long, url string, html string"), f"{workdir}/a", least_bytes=3)
    kinds = {page_of(r.headers): r.headers["warc-type"] for r in read_back(spark, f"{workdir}/a")}
    assert kinds == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_no_pages(spark, workdir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/a")
    assert read_back(spark, f"{workdir}/a") == []


def records(count: int) -> list[bytes]:
    rng = random.Random(count)
    return [warc._page_record(str(i), "http://h/", rng.randbytes(rng.randrange(900)), None, "2020-01-01T00:00:00Z") for i in range(count)]


def test_damage_costs_only_the_records_it_hits(spark, workdir):
    """Bytes are corrupted on purpose, in gzipped and in plain archives."""
    rng = random.Random(8)
    for pack in (warc._compressed, bytes):
        parts = [pack(r) for r in records(60)]
        starts = [sum(map(len, parts[:i])) for i in range(61)]
        for trial in range(20):
            data, hit = bytearray(b"".join(parts)), set()
            for _ in range(3):
                # Bytes of a payload or a gzip stream, or of the version line.
                k = rng.randrange(60)
                place = starts[k] + rng.choice([0, len(parts[k]) - 6 if pack is not bytes else 6])
                data[place] ^= 0x55
                hit.add(k)
            cut = rng.randrange(starts[58] + 1, starts[59])
            found = list(salvage(bytes(data[:cut])))
            kept = {int(page_of(r.headers)) for _, _, r in found if r}
            hit_or_cut = hit | {58, 59}
            assert kept >= set(range(60)) - hit_or_cut
            assert [s for s, _, _ in found] == [0, *[e for _, e, _ in found][:-1]] and found[-1][1] == cut
    open(f"{workdir}/plain.warc", "wb").write(b"junk" + records(3)[0] + b"WARC/1.0\r\nbroken")
    gaps = damaged_gaps(read_archives(spark, workdir)).collect()
    assert [(r.offset, r.length) for r in gaps] == [(0, 4), (4 + len(records(3)[0]), 16)]
    assert gaps[0].archive.endswith("plain.warc")
