"""Secret spans against a plain regular-expression scan. All credentials here are made up for the tests."""

import hashlib
import random
import re
import string

from factgrid.llm.secrets import KINDS, redact_secrets, scan_secrets

PATTERNS = (
    ("assign", r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]+"),
    ("hex", r"[0-9a-f]+"),
)
LEAST = {"assign": 6, "access": 20, "hex": 24}


def brute_force(text):
    out = []
    for kind, pattern in PATTERNS:
        for m in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0):
            if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]:
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


def token(seed, alphabet, n):
    return "".join(random.Random(seed).choices(alphabet, k=n))


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in scan_secrets(docs).collect()}


def test_known_kinds_match_a_plain_scan(spark):
    hexes = hashlib.sha1(b"made up").hexdigest()
    texts = [
        None, "", "no secret here", f"token = \"{hexes}\"", f"é😀 TOKEN:{hexes} tail", "password=abc", "password=abcdef",
        'token=token:"abcdefgh"', "Api_Key='a.b-c_d=e' apikey = 12345", "AKIA" + "Q" * 15, "x AKIA" + "Q7" * 8 + " AKIAAKIA" + "Z" * 14,
        f"{hexes}{hexes} {hexes[:23]} {hexes[:24]}", "token=" * 30, f"{hexes} " * 300, f"secret: {hexes}\nsecret: {hexes}",
    ]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 3] == brute_force(text), text


def test_random_strings_are_added_and_ordinary_ones_are_not(spark):
    keys = [token(i, string.ascii_letters + string.digits + "+/", 48) for i in range(40)]
    words = ["internationalization2example", "2024/docs/getting-started/with/tables", "a1" * 20, "thisisalongwordwithadigitattheend1", "0" * 40]
    found = scan(spark, [f"say {k} now" for k in keys] + words)
    hits = [i for i in range(len(keys)) if found[i] == [(4, 3, 52)]]
    assert len(hits) >= 36
    assert all(not [s for s in found[len(keys) + j] if s[1] == 3] for j in range(len(words)))


def test_keys_of_many_kinds_among_thousands_of_ordinary_strings(spark):
    letters = string.ascii_letters + string.digits
    kinds = {
        "upper-case hex": ("", "0123456789ABCDEF", 32), "base32": ("", string.ascii_uppercase + "234567", 32), "base64": ("", letters + "+/", 40),
        "URL-safe": ("", letters + "-_", 40), "prefixed": ("ghq_", letters, 36), "two prefixes": ("sk-live-", letters, 40), "letters": ("", string.ascii_letters, 48),
    }
    keys = [(kind, prefix + token(f"{kind}{i}", alphabet, n)) for kind, (prefix, alphabet, n) in kinds.items() for i in range(30)]
    pick = random.Random(9)
    words = "internationalization getting started with large tables documentation release notes version index page article reference".split()
    ordinary = []
    for i in range(6000):
        w = pick.choices(words, k=pick.randint(4, 7))
        ordinary.append(["/".join(w) + str(i), "-".join(w), "_".join(w).upper() + str(i), "".join(x.title() for x in w), "".join(w), f"{i:030d}"][i % 6])
    found = scan(spark, [f"say {k} now" for _, k in keys] + ordinary)
    for kind in kinds:
        hits = [found[i] == [(4, 3, 4 + len(k))] for i, (of, k) in enumerate(keys) if of == kind]
        assert sum(hits) >= 26, kind
    wrong = [t for i, t in enumerate(ordinary) if [s for s in found[len(keys) + i] if s[1] == 3]]
    assert len(wrong) <= 6, wrong[:10]


def test_a_text_with_very_many_secrets(spark):
    found = scan(spark, ["token=abcdef1 " * 40_000])
    assert len(found[0]) == 40_000 and found[0][-1] == (14 * 39_999, 0, 14 * 40_000 - 1)


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "token=abcdef1 end", "a"), (2, None, "b"), (3, "clean", None)], "doc_id long, text string, _spans2 string")
    rows = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert rows[1].text == "[secret] end" and rows[2].text is None and rows[3].text == "clean"
    assert redact_secrets(docs).columns == docs.columns


def test_empty_table(spark):
    assert scan(spark, []) == {}
