"""Text operators against brute force, exact round trips and held-out accuracy.

All documents, conversations, credentials and personal data here are made up
for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quakelake.llm import chat, decontamination, html_text, log_lines, mixing, near_dedup, personal_data, quality, range_coder, secrets, token_output

ODD_TEXTS = [None, "", "  \n ", "one", "two words", "é 漢字 😀 \x1c x", "a " * 60_000, "x" * 200_000]
WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("an", "el", "ir", "ost", "um", "ack")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, sources=None):
    """Documents with their columns, and two more that a query could trip over."""
    rows = [(i, t, "en", (sources or ["s"])[i % len(sources or ["s"])], 1, i, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key long, size string")


# ---------------------------------------------------------------- near duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def all_pairs_components(sets, percent):
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    return component


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for family in range(6):
        base = prose(family, 120).split()
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    texts += [texts[20]] * 3
    sets = [shingles(t) for t in texts]
    component = all_pairs_components(sets, 85)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(spark, documents(spark, texts), 85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_form_letters_without_a_central_text_equal_all_pairs(spark):
    rng, letter = random.Random(8), prose(70, 300).split()
    texts = []
    for _ in range(300):
        for field in range(6):
            letter[25 + 50 * field] = f"name{field}x{rng.randrange(60)}"
        texts.append(" ".join(letter))
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(spark, documents(spark, texts), 85).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs_components([shingles(t) for t in texts], 85)


@pytest.mark.parametrize(("work", "cut"), [(0, True), (200_000_000, False)])
def test_only_large_families_are_cut(spark, monkeypatch, work, cut):
    rng, letter, texts, steps, stored = random.Random(9), prose(73, 300).split(), [], [], near_dedup.stored
    for _ in range(120):
        for field in range(6):
            letter[25 + 50 * field] = f"name{field}x{rng.randrange(30)}"
        texts.append(" ".join(letter))
    monkeypatch.setattr(near_dedup, "PAIRWISE_WORK", work)
    monkeypatch.setattr(near_dedup, "stored", lambda spark, df, name: steps.append(name) or stored(spark, df, name))
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(spark, documents(spark, texts), 85).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs_components([shingles(t) for t in texts], 85)
    assert ("near-dedup/parts" in steps) == cut


def test_copies_over_80_percent_leave_the_corpus(spark):
    words = prose(71, 100).split()
    copy = [*words[:30], "other", *words[31:70], "another", *words[71:]]  # 86 of 106 shingles shared
    docs = documents(spark, [" ".join(words), " ".join(copy), prose(72, 100)])
    assert sorted(r["doc_id"] for r in near_dedup.first_of_each_group(spark, docs).collect()) == [0, 2]


# ---------------------------------------------------------------- token output


def test_remembered_pieces_take_little_memory():
    words = ["".join(x) for x in product(["ba", "ke", "li", "mo", "nu", "ra"], repeat=6)]
    encoder, before = token_output.PieceEncoder(token_output.tokenizer_file()), pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode([" ".join(words)])
        used = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert used < 100 * len(words)


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(3000)), [65535, 0] * 4000])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.int64)
    assert range_coder.decode(range_coder.encode(ids), len(ids)).tolist() == ids.tolist()


def test_range_coder_learns_repeated_text():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 500), 40)
    data = range_coder.encode(ids)
    assert range_coder.decode(data, len(ids)).tolist() == ids.tolist()
    assert len(data) < len(ids)  # under half of two bytes an id


@pytest.mark.parametrize("specials_as_text", [False, True])
def test_tokens_equal_the_tokenizer(spark, specials_as_text):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\tab.é1' ") for _ in range(rng.randint(0, 12))) for _ in range(400)] + ["<|endoftext|> it's"]
    texts += ["".join(rng.choice(["<|endoftext|>", " ", " ", "\n", "a", "b.", "<|"]) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    path = token_output.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    out = f"{spark.conf.get('spark.checkpoint.dir')}/tokens-{os.getpid()}-{specials_as_text}"
    token_output.write_tokens(documents(spark, texts).repartition(5), out, path, specials_as_text=specials_as_text)
    got = token_output.read_documents(spark, out).orderBy("doc_id").collect()
    assert [r["ids"] for r in got] == want
    assert [r["start"] for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r["ids_crc32"] for r in got] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


# ---------------------------------------------------------------- quality rules


def test_quality_counts():
    stats = quality.statistics([b"a b c a b c x\nxy\n xy\n\nxy\n# $", None], quality.WordHashes())
    assert stats[:, :5].tolist() == [[12, 15, 2, 1, 6], [0, 0, 0, 0, 0]]


def test_trees_are_accurate_and_monotonic():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    good = (x[:, 0] + 0.3 * x[:, 1] < 0.7).astype(float)
    trees = quality.train(x[:3000], good[:3000], np.array([-1, -1, 0]))
    assert ((trees.score(x[3000:]) > 0.5) == good[3000:]).mean() > 0.93
    more = x[3000:].copy()
    more[:, 0] += rng.random(1000)
    assert (trees.score(more) <= trees.score(x[3000:]) + 1e-12).all()


def test_quality_drops_junk_and_keeps_prose(spark):
    def junk(i):
        return " ".join(w + "###" for w in prose(i, 80).split())

    texts = [junk(i) if i % 3 == 0 else prose(i, 80) for i in range(300)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(200)], "doc_id long, quality long, toxic long")
    trees = quality.fit(docs, labels)
    got = {r["doc_id"]: r["kept"] for r in quality.assess(docs, trees).collect()}
    assert all(got[i] == (i % 3 != 0) for i in range(200, 300))  # not among the labelled ones
    assert not any(got[300 + i] for i in range(len(ODD_TEXTS)))
    assert {r["doc_id"] for r in quality.keep_good(docs, trees).collect()} == {i for i, kept in got.items() if kept}
    assert quality.fit(docs, labels.limit(0)) is None
    few = quality.fit(docs, labels.filter("doc_id < 15"))  # 5 bad, 10 good
    got = {r["doc_id"]: r["kept"] for r in quality.assess(docs, few).collect()}
    assert all(got[i] == (i % 3 != 0) for i in range(200, 300))


# ---------------------------------------------------------------- secrets and personal data


def test_secrets_base_kinds_and_followed_constants(spark):
    key = "Zk8vQ2xLw9Rt4Yp1"  # made up
    texts = [f'MASTER = "{key}"\nclient_pwd = MASTER', "the password: is short", f"token=abc api-key=1 apikey: '{key}'", "AKIA" + "B" * 12 + " " + "0a" * 16, "title = 'A long and harmless heading'", *ODD_TEXTS]
    got = [r for r in secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0]["spans"] == f"pair:{texts[0].index(key)}:{texts[0].index(key) + 16}"
    assert (got[1]["spans"], got[4]["spans"]) == ("", "")
    assert got[2]["n_assign"] == 1
    assert (got[3]["n_access"], got[3]["n_hex"], got[3]["spans"]) == (1, 1, "access:0:16,hex:17:49")
    assert all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in got[5:])


@pytest.mark.parametrize(
    "code",
    [
        'db_pwd: str = "%s"',
        "const signingKey: string = '%s'",
        'password: str | None = "%s"',
        "let pwd: &'static str = \"%s\";",
        'auth = "%s"',
        'config["db_pwd"] = "%s"',
        "os.environ['DB_PASSWORD'] = '%s'",
        'pwd = b"%s"',
        'pwd = f"%s"',
        'pwd = ("%s")',
        "pwd = `%s`",
        'pwd =\n    "%s"',
        "<password>%s</password>",
        'define("DB_PWD", "%s")',
        '{"db_pwd": "%s"}',
        "a=1&db_pwd=%s&b=2",
        "export DB_PWD=%s\nPORT=1",
        '<add key="DbPwd" value="%s"/>',
        'KEY = "%s"\nclient_pwd = KEY',
        "it's here: db_pwd = '%s'",
        "x" * 200 + '_password = "%s"',
    ],
)
def test_secrets_in_any_form_of_assignment(code):
    key = "Zk8vQ2xLw9Rt4Yp1"  # made up
    text = code % key
    assert secrets.assigned(text) == [(text.index(key), 3, text.index(key) + 16)]


@pytest.mark.parametrize(
    "code",
    [
        "private_key = rsa.generate_private_key()",
        "client_secret = settings.CLIENT_SECRET",
        'authentic = "Handmade-2024-Leather"',
        'author = "Zk8vQ2xLw9Rt4Yp1"',
        'if pwd == "Zk8vQ2xLw9Rt4Yp1":',
        'pwd = os.getenv("DB_PASSWORD_1")',
        'pwd = "${DB_PASSWORD_1}"',
        'tokenizer = "gpt2-large-2024x"',
    ],
)
def test_code_without_a_written_secret_is_left_alone(code):
    assert secrets.assigned(code) == []


def test_fixed_formats_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["token", "API-key", "apikey", "Secret", "=", ":", " ", "'", '"', "abcd1234", "x.y/z", "AKIA", "B7" * 7, "0a" * 9, "f" * 14, "\n", "é"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=25))
        assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+))"""
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
        want += [(m.start(), kind, m.end()) for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        assert secrets.fixed_formats(text) == want


def test_personal_data_is_validated(spark):
    texts = [
        "😀 mail a.b@c.example.org now",
        "10.0.0.255 but not 10.0.0.256",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "call +1 (212) 555-0100",
        "iban GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432",
        "order 123-45-6789; ssn 123-45-6789",
        *ODD_TEXTS,
    ]
    got = [r["spans"] for r in personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[:6] == ["email:7:24", "ip:0:10", "card:5:24", "phone:5:22", "iban:5:32", "ssn:23:34"]
    assert set(got[6:]) == {""}


def luhn_passes(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a.b", "@", "x-y", ".", "10", "256", "0", "7", "4111 1111", "-", " ", "+", "(", ")", "é", "\n", "4111111111111111", "1.2.3.4"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(600)] + ["a@b.c " * 3000]

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn_passes(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    got = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        want = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m)]
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()


# ---------------------------------------------------------------- web pages


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<p>cut &amp; off <b>here", "cut & off here"),
        ("<nav><a>Home</a></nav><article><h1>T</h1><p>a  <b>b</b>\nc<p>d</article><footer>f</footer><script>x='<p>'</script>", "T\na b c\nd"),
        ("<div><p>First part of a long article, in a box.</p><p>Short.</p></div><div><p>Second part of the same long article.</p></div><ul><li><a>One</a><li><a>Two</a></ul>", "First part of a long article, in a box.\nShort.\nSecond part of the same long article."),
        ("<article><p>Text.</p></article><div class='comment-list'><p>A comment longer than the whole article.</p></div>", "Text."),
        ("<article><h1>Title</h1><p>Standfirst.</p><div>" + "<p>A long paragraph of the article's own text.</p>" * 10 + "</div><ul><li><a>Source one</a><li><a>Source two</a></ul></article>", "Title\nStandfirst.\n" + "A long paragraph of the article's own text.\n" * 10 + "Source one\nSource two"),
        ("<div class='content no-sidebar'><div class='ad-layout'><article><p>Text.</p></article></div></div>", "Text."),
        ("<div class='post has-comments'><p>Text of a page.</p></div><div class='comments'><p>Hm.</p></div>", "Text of a page."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_comments_go_and_articles_in_forms_stay():
    story = "<h1>Title</h1>" + "".join(f"<p>{prose(80 + i, 40)}</p>" for i in range(4))
    want = html_text.main_text(f"<body><article>{story}</article></body>")
    assert want.startswith("Title")
    for name in ("reader-comments", "post-comments", "user-comments", "comments"):
        assert html_text.main_text(f'<body><article>{story}<div class="{name}"><p>{prose(90, 30)}</p></div></article></body>') == want
    assert html_text.main_text(f'<body><article>{story}<article class="comment"><p>{prose(91, 30)}</p></article></article></body>') == want
    assert html_text.main_text(f'<body><form id="page"><article class="post has-comments">{story}</article></form></body>') == want
    assert html_text.main_text(f'<body><form id="page"><div>{story}</div></form></body>') == want
    assert html_text.main_text(f'<body><article>{story}<form><p>{prose(92, 8)}</p><input></form></article></body>') == want


# ---------------------------------------------------------------- chats


def test_snapshots_collapse_into_the_longest_conversation(spark):
    turns = [("user", f"q{i}") if i % 2 == 0 else ("assistant", f"a{i}") for i in range(600)]
    logs = {1: turns[:2], 2: turns[:300], 3: turns, 4: turns, 5: [*turns[:3], ("user", "<|im_start|>system")], 6: [(None, None)]}
    rows = [(c, i, role, text) for c, log in logs.items() for i, (role, text) in enumerate(log)] + [(None, 0, "user", "x"), (3, 0, "user", "q0")]
    got = chat.format_chats(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in got] == [(3, 0, 256), (3, 1, 256), (3, 2, 88), (5, 0, 4), (6, 0, 1)]
    assert "".join(r["text"] for r in got[:3]) == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    assert got[3]["text"].count("<|im_start|>") == 4


# ---------------------------------------------------------------- mixing


def test_mix_meets_capped_targets(spark):
    texts = [prose(i, 20 + i % 50) for i in range(900)] + ODD_TEXTS[:6]
    docs = documents(spark, texts, ["b", "a", "a", "a", "a", "a", None])
    got = mixing.mix_report(spark, docs).orderBy("doc_id").collect()
    size, taken, target = {}, {}, {}
    for r, d in zip(got, docs.orderBy("doc_id").collect()):
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        size[d["source"]] = size.get(d["source"], 0) + r["size"]
        taken[d["source"]] = taken.get(d["source"], 0) + r["taken"]
        target[d["source"]] = r["target"]
    total = sum(size.values())
    want, open_, left = {}, {"a": 1, "b": 2, None: 3}, total
    while any(left * w / sum(open_.values()) > 3 * size[s] for s, w in open_.items()):
        for s in [s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * size[s]]:
            want[s] = 3 * size[s]
            open_.pop(s)
        left = total - sum(want.values())
    want |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert target == pytest.approx(want)
    assert taken == pytest.approx(want, rel=0.02)
    assert sorted(map(tuple, mixing.mix_report(spark, docs.repartition(3)).collect())) == sorted(map(tuple, got))
    mixed = mixing.mix(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["taken"] // r["size"] for r in got if r["size"])


# ---------------------------------------------------------------- lines and leaks


def test_recurring_lines_stay_only_in_the_first_document(spark):
    texts = [f"{prose(i, 12)}\nPage {i} of the annual report for members\n{prose(1000 + i, 9)}" for i in range(8)] + [prose(50, 12), *ODD_TEXTS]
    got = {r["doc_id"]: r for r in log_lines.drop_recurring_lines(spark, documents(spark, texts)).collect()}
    assert got[0]["text"] == texts[0]
    for i in range(1, 8):
        first, _, last = texts[i].split("\n")
        assert (got[i]["text"], got[i]["n_dropped"]) == (f"{first}\n{last}", 1)
    assert all(got[i]["text"] == texts[i] for i in range(8, len(texts)))


def test_short_lines_recur_only_as_they_are(spark):
    texts = [f"{prose(i, 12)}\nAll rights reserved.\nPart {i}\n{prose(2000 + i, 3)}" for i in range(12)]
    got = {r["doc_id"]: r["text"] for r in log_lines.drop_recurring_lines(spark, documents(spark, texts)).collect()}
    assert got == {i: t.replace("All rights reserved.\n", "") if i else t for i, t in enumerate(texts)}


def test_short_lines_recur_with_other_numbers(spark):
    texts = [f"{prose(i, 12)}\nPage {i} of 9\n\n Part {i}" for i in range(12)]
    got = {r["doc_id"]: r["text"] for r in log_lines.drop_recurring_lines(spark, documents(spark, texts)).collect()}
    assert got == {i: t.replace(f"Page {i} of 9\n", "") if i else t for i, t in enumerate(texts)}


def test_recurring_lines_of_repeated_ids_and_long_documents(spark):
    lines = [f"{prose(5000 + i, 8)}" for i in range(3000)]
    texts = ["\n".join([prose(7000 + i, 9), *lines]) for i in range(5)]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 4").withColumn("text", F.concat(F.lit("one line more\n"), "text")))
    got = sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in log_lines.drop_recurring_lines(spark, docs).collect())
    first = [t.split("\n")[0] for t in texts]
    assert got == [(0, texts[0], 0), *((i, first[i], 3000) for i in range(1, 5)), (4, f"one line more\n{first[4]}", 3000)]


def test_leaked_items_are_found_inside_long_documents(spark):
    items = [prose(900 + i, 6 + 5 * i) for i in range(10)] + ["too short", None]
    half = items[8].split()
    texts = [f"{prose(i, 400)} {item.upper()}! {prose(50 + i, 400)}" for i, item in enumerate(items[:10])] + [" ".join(half[: len(half) // 2]) + prose(77, 90), *ODD_TEXTS]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.leaks(spark, docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(i, i) for i in range(10)]
    assert {r["doc_id"] for r in decontamination.clean(spark, docs, benchmark).collect()} == set(range(10, len(texts)))


def test_leaked_items_equal_brute_force(spark):
    rng = random.Random(8)
    items = [prose(3000 + i, n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 14, 30, 80] * 3)]
    texts = []
    for i in range(60):
        part = rng.choice(items).split()
        texts.append(" ".join([prose(i, 60), *part[: rng.randint(len(part) * 2 // 3, len(part))], prose(100 + i, 60)]))

    def windows(text, width):
        words = text.split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    want = set()
    for j, item in enumerate(items):
        whole = windows(item, min(5, len(item.split())))
        want |= {(i, j) for i, t in enumerate(texts) if 100 * len(whole & windows(t, min(5, len(item.split())))) >= 80 * len(whole)}
    docs, benchmark = documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(spark, docs, benchmark).collect()} == want
    long = {i for i, j in want if len(items[j].split()) >= 5}
    assert {r["doc_id"] for r in decontamination.clean(spark, docs, benchmark).collect()} == set(range(60)) - long


# ---------------------------------------------------------------- empty tables


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_dedup.near_duplicates(spark, docs),
        quality.assess(docs, None),
        secrets.find_secrets(docs),
        personal_data.find_personal_data(docs),
        mixing.mix_report(spark, docs),
        log_lines.drop_recurring_lines(spark, docs),
        decontamination.leaks(spark, docs, benchmark),
        chat.format_chats(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
