"""Quality measures against a plain version, and verdicts on made-up junk."""

import math
import os
import random
import re
from collections import Counter

import sentencepiece

from bloomline.llm.fertility import fertility_rules

ODD = ["", None, " \n", "x", "a b c " * 40, "line one here\nline one here\n \nother\n\nother", "été 日本語 \U0001F600 naïve" * 3,
       "#*$ <b> | & %\tq", "w " * 20000, "a\x1cb c d"]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_measures_and_verdicts(spark):
    rnd = random.Random(4)
    words = "the river bank was quiet when evening came and people walked home along water under trees with dogs".split()
    prose = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(40, 200))) for _ in range(120)]
    junk = ["".join(rnd.choice("qzxjkw%$#") for _ in range(300)) + " " + " ".join("%#$" + str(i) for i in range(60)) for _ in range(5)]
    texts = prose + junk + ODD
    rows = [(i, t, "en" if i < 125 else None, "c") for i, t in enumerate(texts)] + [(None, "no id", "fr", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").repartition(5)
    got = {r.doc_id: r for r in fertility_rules(df).collect()}
    assert len(got) == len(rows)
    coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(t), repr(t)[:60]
        ids = [x for w in re.findall(r"[^\x20\x09-\x0D]+", t or "") for x in coder.encode(w)]
        if ids:
            shares = [n / len(ids) for n in Counter(ids).values()]
            assert math.isclose(r.chars_per_token, r.word_chars / len(ids))
            assert math.isclose(r.entropy, -sum(p * math.log2(p) for p in shares), abs_tol=1e-9)
            assert math.isclose(r.byte_share, sum(map(coder.is_byte, ids)) / len(ids))
    assert all(got[i].kept for i in range(120)) and not any(got[i].kept for i in range(120, 125))
    assert got[126].base_failed and not got[126].kept


def test_copies_do_not_narrow_the_bands(spark):
    """Made-up prose in which one text, copied and slightly changed, is most of a language."""
    rnd = random.Random(5)
    words = "la rivière était calme quand le soir venait et les gens rentraient chez eux sous des arbres avec leurs chiens".split()
    prose = [[rnd.choice(words) for _ in range(rnd.randrange(40, 400))] for _ in range(150)]
    near = [list(prose[0]) for _ in range(200)]
    for text in near:
        text[rnd.randrange(len(text))] = rnd.choice(words)
    texts = [" ".join(t) for t in prose + [prose[0]] * 600 + near]
    df = spark.createDataFrame([(i, t, "fr") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(4)
    kept = {r.doc_id for r in fertility_rules(df).where("kept").collect()}
    assert len(kept & set(range(150))) >= 147


def test_symbol_ridden_text_of_each_language(spark):
    """Made-up prose of real words, and the same with symbols after every word or line breaks drawn as bars."""
    rnd = random.Random(6)
    words = {
        "en": "the river bank was quiet when evening came and people walked home along water under trees with their dogs",
        "fr": "la rivière était calme quand le soir venait et les gens rentraient chez eux sous des arbres avec leurs chiens",
        "es": "el río estaba tranquilo cuando llegaba la tarde y la gente volvía a casa bajo los árboles con sus perros",
        "de": "der Fluss war ruhig als der Abend kam und die Leute gingen unter den Bäumen mit ihren Hunden nach Hause"}
    rows, junk = [], set()
    for lang, text in words.items():
        for i in range(110):
            own = [rnd.choice(text.split()) for _ in range(rnd.randrange(40, 600))]
            if i >= 100:
                own = [w + rnd.choice(["%%%", "***", "$$$", "###"]) for w in own] if i % 2 else [x for w in own for x in (w, "|")]
                junk.add(len(rows))
            rows.append((len(rows), " ".join(own), lang))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    kept = {r.doc_id for r in fertility_rules(df).where("kept").collect()}
    assert not kept & junk and len(kept) >= 392


def test_empty_table(spark):
    assert fertility_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
