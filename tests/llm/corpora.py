"""Helpers for building and inspecting small synthetic test corpora."""

from tests.support import create_df, collect_rows

SYLLABLES = {
    "ka": "ka ki ku ro sa shi to mo na yu".split(),
    "be": "ber sch ung ein lich zu keit ach ü ge".split(),
    "zh": "жи ла ско вы да при но ть ми ост".split(),
}


def random_text(rng, lang="ka", words=40):
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame from a list of texts (ids start at 0) or a dict of texts keyed by id."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", rows)


def collect_by_id(df, *columns):
    """Collect ``columns`` keyed by ``doc_id``, as tuples or as scalars for a single column."""
    rows = collect_rows(df)
    by_id = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(by_id) == len(rows)
    return {
        key: by_id[key][0] if len(columns) == 1 else by_id[key] for key in sorted(by_id)
    }


def words_of(text):
    """Split text into lowercase words, using bytes so only ASCII case and whitespace apply."""
    return (text or "").encode().lower().split()


def is_similar(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def as_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]
