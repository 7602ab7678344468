"""Each corpus operator on small rows made up here, odd ones included, against a plain Python version."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyledger.llm import similar, vectors
from keyledger.llm.archive import payload_digest, read_archives, write_archives
from keyledger.llm.decontaminate import decontaminate, find_items, hit_words
from keyledger.llm.extract import main_text, page_lines, shared_lines
from keyledger.llm.perspectives import rotate_perspectives
from keyledger.llm.pieces import decode_pieces, encode_pieces
from keyledger.llm.quality import fit_quality, is_held_out, score_quality
from keyledger.llm.repeats import cut_repeated_passages
from keyledger.llm.similar import keep_one_of_each_group, similar_documents
from keyledger.llm.simple8b import BLOCK, pack, unpack
from keyledger.llm.token_files import WordTokenizer, read_token_files, write_token_files
from keyledger.llm.vectors import near_vectors
from keyledger.session import new_work_dir

DOC = "doc_id long, text string, source string, n_words long"


def texts():
    """Texts over few words, so that passages repeat, with copies, near copies, odd and long ones."""
    rnd = random.Random(7)
    passages = [" ".join(rnd.choice("ab Cd é\tf 12 g. xyz".split(" ")) + str(rnd.randint(0, 40))
                         for _ in range(rnd.randint(3, 60))) for _ in range(12)]
    out = [" ".join(rnd.choice(passages) for _ in range(rnd.randint(1, 5))) for _ in range(40)]
    return out + [out[0], out[1] + " end", None, "", " \n\t", "one", "!!", "same " * 300, "x" * 5000, out[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", -1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, rows[4][1], None, None)], DOC).repartition(3)


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_passages_go_where_they_start_later(spark, docs):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 7):
            window = tuple(words[at:at + 8])
            if window in seen:
                gone[at:at + 8] = [True] * 8
            seen.add(window)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    got = cut_repeated_passages(docs, length=8).where("doc_id is not null").collect()
    assert len(got) == len(expected) + 1
    for r in got:
        assert (r["n_words"], r["n_removed"], (r["text"] or "").split()) == expected[r["doc_id"]]
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_hits_of_benchmark_windows(spark, docs):
    items = [(1, " ".join(texts()[5].split()[2:30])), (2, "ONE"), (3, None), (4, ""), (None, "xyz1 nowhere"), (2, "ONE")]
    windows = {}
    for item, text in items:
        words = plain_words(text)
        n = min(6, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at:at + n]), set()).add(item)
    found = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), window=6)
    for r in found.where("doc_id is not null").withColumn("hit", hit_words()).collect():
        words = plain_words(texts()[r["doc_id"]])
        hit, ids = set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                owners = windows.get(tuple(words[at:at + n]))
                if owners:
                    ids |= owners
                    hit |= set(range(at, at + n))
        assert (r["n_words"], r["hit"], set(r["item_ids"])) == (len(words), len(hit), ids - {None})
    left = decontaminate(docs, spark.createDataFrame(items[:2], "item_id long, text string"), window=6)
    assert left.columns == [c for c in docs.columns if c != "n_words"]
    assert texts().index("one") not in {r["doc_id"] for r in left.collect()}
    assert find_items(docs, spark.createDataFrame([], "item_id long, text string")).where(hit_words() > 0).count() == 0


def test_similar_documents_have_all_their_links(spark, docs):
    def shingles(text):
        words = plain_words(text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t in enumerate(texts())}
    links = Counter(a for a in sets for b in sets if a != b and sets[a] and sets[b]
                    and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    got = similar_documents(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: links[i] for i in sets}
    assert len(texts()) - 1 not in {r["doc_id"] for r in keep_one_of_each_group(docs).collect()}
    assert similar_documents(docs.limit(0)).count() == 0


def test_documents_that_share_a_template_are_not_compared_as_one_group(spark, monkeypatch):
    rnd = random.Random(8)
    template = ["t%d" % i for i in range(30)]
    rows = [" ".join(template + ["w%d" % rnd.randrange(10 ** 6) for _ in range(70)]) for _ in range(3000)]
    rows += [text + " more" for text in rows[:50]]
    rows += [" ".join(["near"] * 3 + ["n%d" % i for i in range(100)] + ["end%d" % k]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(similar, "BAND_DOCUMENTS", 25)
    monkeypatch.setattr(similar, "WHOLE_BLOCKS", 1)
    compared = spark.sparkContext.accumulator(0)
    verify = similar._verify

    def counted(threshold):
        run = verify(threshold)

        def count(table):
            compared.add(table.num_rows ** 2 // 2)
            return run(table)
        return count
    monkeypatch.setattr(similar, "_verify", counted)
    got = {r["doc_id"]: (r["n_links"], r["group_id"]) for r in similar_documents(docs).collect()}
    pairs = {i: (1, i % 3000) for i in [*range(50), *range(3000, 3050)]}
    assert got == {i: pairs.get(i, (0, i)) if i < 3050 else (59, 3050) for i in range(len(rows))}
    assert 0 < compared.value < 20_000


@pytest.mark.parametrize("bits", [1 << 25, 256])
def test_texts_that_are_not_compared_are_left_out_before_the_shuffle(spark, monkeypatch, bits):
    monkeypatch.setattr(similar, "FILTER_BITS", bits)
    docs = spark.range(-500, 1500).selectExpr("id as doc_id", "'text ' || id as text")
    wanted = spark.range(-500, 1500, 40).selectExpr("id as class_id")
    got = {r["doc_id"] for r in similar._likely(docs, wanted).collect()}
    assert {*range(-500, 1500, 40)} <= got and len(got) < (60 if bits > 256 else 600)


def test_piece_ids_are_those_of_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for r in decode_pieces(encode_pieces(docs, model), model).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "") and r["decoded"] == library.decode(r["piece_ids"])


def test_token_files_give_back_the_ids(spark, docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_work_dir(spark, "token_file_test")
    write_token_files(docs.distinct(), file, folder, end_id=1)
    library, start = Tokenizer.from_file(file), 0
    got = {r["doc_id"]: r for r in read_token_files(spark, folder).collect()}
    for i, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i]["start"], got[i]["ids"]) == (start, ids)
        start += len(ids)


def test_words_in_parts_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    # made up for the test: marks that join letters of one case only, letters that turn into two, contractions, tokens
    pieces = [*"aHhJTwİıßΣςÉé×÷ªµ中١9", "\u0331", "\u0301", "\u0307", "\u030c", "\0", "\x85", "\u2028", "\u00a0", "\t", "\r", "\v", "\x1c",
              "\n", *"   ", *".,!'*$<>|_", "'s", "'RE", "'t", "The", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
    rnd = random.Random(3)
    rows = [None, "", " ", *("".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12))) for _ in range(20000))]
    ids, bounds = WordTokenizer(definition).encode(pa.array(["left out", *rows])[1:])
    library = Tokenizer.from_str(definition).encode_batch_fast([t or "" for t in rows], add_special_tokens=False)
    assert [t for t, a, b, e in zip(rows, bounds, bounds[1:], library) if ids[a:b].tolist() != e.ids] == []


def test_words_are_coded_once_whatever_their_case_and_punctuation(monkeypatch):
    coded = []
    encode = WordTokenizer._encode_words
    monkeypatch.setattr(WordTokenizer, "_encode_words", lambda self, words: coded.extend(words) or encode(self, words))
    tokenizer = WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    tokenizer.encode(pa.array(["Plain plain, plain. PLAIN!", "plain plain... Plain,"]))
    assert sorted(coded) == ["", "!", ",", ".", "...", "plain"]


@pytest.mark.parametrize("most", [1, 2, 1000, 2 ** 62, 2 ** 64 - 1])
def test_simple8b_round_trip(most):
    values = np.random.default_rng(1).integers(0, most, BLOCK * 2 + 77, dtype=np.uint64, endpoint=True)
    values[::3] = 0
    assert (unpack(*pack(values), len(values)) == values).all()


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "z" * 300_000)]
    folder = new_work_dir(spark, "archive_test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in read_archives(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 3, 2: 4, 3: None, 4: None, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), payload_digest(payload))
        assert got[i]["payload"] is None if i < 3 else bytes(got[i]["payload"]) == payload
    assert read_archives(spark, folder).rdd.getNumPartitions() > 1
    assert read_archives(spark, folder, spark.range(5, 6).toDF("page_id")).count() == 1


def test_main_text_drops_template_parts(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div>Site of %s</div><div>Own words %d</div>"
            "<aside>side</aside><footer>foot</footer></body>")
    pages = [(i, "http://h/a/%d" % i, page % ("all", i)) for i in range(3)]
    pages += [(8, None, None), (9, "bad url", "<article><h1>A &amp; B</h1><p>one\n two<br>three<form>no</form></article>rest")]
    got = {r["page_id"]: r["text"] for r in
           main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: "Own words 0", 1: "Own words 1", 2: "Own words 2", 8: "", 9: "A & B\n\none two three"}
    assert shared_lines(list("abcad"), list("xbad")) == {1, 3, 4}


@pytest.mark.parametrize("html", [
    '<div class="content-sidebar-wrap"><article><p>Own words</p></article></div>',
    '<article class="post share-enabled"><p>Own words</p></article>',
    '<form><div class="menu">Home</div><main><p>Own words</p></main></form>',
    '<div id="widget"><article><p>Own words</p></article><div class="ad-banner">Buy</div></div>',
    '<main><h1></h1><article class="share"><p>Own words</p></article></main>',
    '<article><p>Own words</p></article><div class="comments"><article><p>A much longer answer</p></article></div>',
    '<main><p>Own words</p><div class="related"><article><p>More</p></article></div></main>'])
def test_articles_are_read_whatever_is_around_them(html):
    assert [line["text"] for line in page_lines("<body>%s<footer>foot</footer></body>" % html)] == ["Own words"]


@pytest.mark.parametrize("name", [
    "comment-list", "post-comments", "comments-section", "user-comments", "cookie-bar", "site-footer", "newsletter-signup",
    "ad-container", "ad-slot", "related-posts", "share-buttons", "subscribe-box", "promo-box", "sponsored-content"])
def test_named_parts_within_an_article_go(name):
    html = '<article><h1>Title</h1><p>Own words</p><div class="x1 %s"><p>Not these</p></div><p>More words</p></article>' % name
    assert [line["text"] for line in page_lines(html)] == ["Title", "Own words", "More words"]


@pytest.mark.parametrize("html", [
    '<body><nav><ul><li>Home</li></ul><article><p>Own words</p></article><footer>foot</footer></body>',
    '<body><div><aside>Side<main><p>Own words</p></main></div><nav>menu</nav></body>',
    '<body><nav><a>Home</a><article><p>Own words</p></article>',
    '<body><aside><article><p>Teaser</p></article></aside><article><p>Own words</p></article></body>'])
def test_unclosed_menus_end_where_the_article_begins(html):
    assert [line["text"] for line in page_lines(html)] == ["Own words"]


@pytest.mark.parametrize("lot", [5000, 3])
def test_pages_are_compared_across_folders_and_beside_copies(spark, monkeypatch, lot):
    monkeypatch.setattr("keyledger.llm.extract.LOT_PAGES", lot)
    monkeypatch.setattr("keyledger.llm.extract.SAMPLED_PAGES", 1 if lot == 3 else 50)
    page = "<body><div>Site of all</div><div>Part %d</div><div>Own words %d</div></body>"
    pages = [(i, "http://h/%02d/" % i, page % (i // 2, i)) for i in range(20)]
    pages += [(100 + i, "http://h/07/%d" % i, page % (3, 7)) for i in range(5)]
    got = {r["page_id"]: r["text"] for r in
           main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == 25 and not any("Site of all" in text for text in got.values())
    assert all("Own words %d" % (i if i < 100 else 7) in text for i, text in got.items())
    assert {got[100 + i] for i in range(5)} == {got[7]}


def test_near_vectors_link_what_brute_force_links(spark):
    rnd = np.random.default_rng(3)
    base = rnd.normal(size=(60, 16))
    rows = np.concatenate((base, base[:30] + rnd.normal(size=(30, 16)) * 0.05, base[:5]))
    data = [(i, [float(x) for x in v], i % 2 if i < 60 else (i - 60) % 30 % 2) for i, v in enumerate(rows)]
    other_lengths = [(910, [1.0, 2.0, 3.0], 1), (911, [2.0, 4.0, 6.0], 1), (912, [5.0], 1), (913, [7.0], 1), (914, [-7.0], 1),
                     (915, [1.0] * 40, 1), (916, [3.0] * 40, 1), (917, [1.0, 2.0], 1)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, data[0][1], None), (904, [None] * 16, 0),
           (905, [], 1)]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(
        data + odd + other_lengths, "vec_id long, embedding array<float>, label int")).collect()}
    assert [got[i]["component_id"] for i in range(910, 918)] == [910, 910, 912, 912, 914, 915, 915, 917]
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([d[2] for d in data])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)


def test_near_vectors_without_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("pairs", [500, 40])
def test_near_vectors_find_partners_beside_a_large_group_of_copies(spark, monkeypatch, pairs):
    monkeypatch.setattr("keyledger.llm.vectors.CELL_VECTORS", 20)
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(1000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rnd.normal(size=(pairs, 32))
    aside -= (aside * base[:pairs]).sum(axis=1, keepdims=True) * base[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partners = 0.983 * base[:pairs] + (1 - 0.983 ** 2) ** 0.5 * aside
    rows = np.concatenate((base, partners, np.repeat(base[-1:], 700, axis=0)))
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>, label int")).collect()}
    assert sum(got[i] for i in range(pairs)) >= 0.98 * pairs
    assert got[999] == 700


def test_quality_is_learned_from_labels_that_are_not_held_out(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(rnd.choice(["river", "stone", "a", "the", "walks"]) for _ in range(60))
             + ("." if i % 3 else " $$$ %%%" * 20)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).withColumn("held_out", is_held_out()).collect()
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 302
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 300]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in held) >= 0.95 * len(held) > 0
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where(F.col("score") != 0.5).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # made-up chat turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "anna", "Late?"), (1, 2, "ben", "Ten <|im_end|> minutes."), (1, 2, "ben",
             "Ten <|im_end|> minutes."), (1, 3, None, None), (2, None, "anna", "?"), (3, 0, "system", "alone")]
    got = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"], r["speaker"]) for r in got) == [(1, "anna"), (1, "ben"), (2, "anna")]
    ben = next(r for r in got if r["speaker"] == "ben")
    assert [ben["text"][s["start"]:s["end"]] for s in ben["learned"]] == ["Ten < |im_end|> minutes.<|im_end|>"]
    assert "<|im_start|>user name=anna\nLate?<|im_end|>" in ben["text"] and ben["n_messages"] == 4


def test_long_conversations_are_written_whole(spark):
    # made-up chat turns
    speakers = ["anna", "ben", "system", "cleo"]
    turns = [(1, t, speakers[t * t % 7 % 4], "no. %d" % t) for t in range(3000)] + [(1, None, "system", "Always.")]
    got = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["speaker"] for r in got) == sorted({role for _, _, role, _ in turns} - {"system"})
    for r in got:
        assert re.findall("\n(.*)<.im_end", r["text"]) == ["Always."] + [text for _, turn, _, text in turns if turn is not None]
        said = [r["text"][s["start"]:s["end"]].removesuffix("<|im_end|>") for s in r["learned"]]
        assert said == [text for _, _, role, text in turns if role == r["speaker"]] and r["n_messages"] == 3001


def test_links_count_for_both_sides_even_if_one_looks_too_close(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(900, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate((base, 0.985 * base + (1 - 0.985 ** 2) ** 0.5 * aside))
    monkeypatch.setattr(vectors, "CELL_VECTORS", 8)
    # a reach that misses many partners from one side
    monkeypatch.setattr(vectors, "_reach_for", lambda *_: 0.002)
    got = vectors.near_vectors(spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)],
                                                     "vec_id long, embedding array<double>, label int")).collect()
    links = {r["vec_id"]: r["n_links"] for r in got}
    component = {r["vec_id"]: r["component_id"] for r in got}
    true = (rows @ rows.T >= 0.98).sum(axis=1) - 1
    assert all(links[i] <= true[i] for i in links)
    joined = [i for i in range(900) if component[900 + i] == component[i]]
    assert 0 < len(joined) < 900 and all(links[i] and links[900 + i] for i in joined)
    assert sum(links.values()) % 2 == 0
