"""Tests for language identification accuracy on held-out texts."""

import random

import pytest
import zstandard

from crowdside.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpora import SYLLABLES, collect_by_id, documents, random_text
from tests.support import create_df, collect_sorted_values


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(lang, random_text(rng, lang)) for lang in ["zh", *SYLLABLES] * 60]
    rows += [(None, "no label"), ("xx", None), ("xx", "123")]
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def run_language_id(spark, texts, dictionaries, *columns, **options):
    result = identify_languages(documents(spark, texts), dictionaries, **options)
    return list(collect_by_id(result, *columns).values())


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, dictionaries):
    rng = random.Random(1)
    cases = [
        (lang, n_words)
        for lang in SYLLABLES
        for n_words in [8, 30, 200] * 10 + [50_000]
    ]
    texts = [rng.choice([str, str.upper])(random_text(rng, *case)) for case in cases]
    actual = run_language_id(
        spark, texts, dictionaries, "lang_pred", "rejected", "score"
    )
    assert [row[:2] for row in actual] == [(lang, False) for lang, _ in cases]
    assert all(0 < score < 1 for _, _, score in actual)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rng = random.Random(2)
    texts = [
        random_text(rng, "ka", 1000) + random_text(rng, "be", 5000),
        "καλημέρα σε όλο τον κόσμο " * 3,
    ]
    actual = run_language_id(
        spark, texts, dictionaries, "lang_pred", "rejected", min_margin=0.05
    )
    assert actual == [("be", False), ("zh", True)]


def test_returns_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    columns = "lang_pred", "score", "rejected"
    assert set(
        run_language_id(spark, [None, "", "12 ½ _!"], dictionaries, *columns)
    ) == {("und", 0, True)}
    assert run_language_id(spark, ["kaki"], {}, *columns) == [("und", 0, True)]


def test_single_language_still_rejects_foreign_text(spark, dictionaries):
    texts = [random_text(random.Random(3), lang) for lang in ("ka", "zh")]
    actual = run_language_id(
        spark, texts, {"ka": dictionaries["ka"]}, "lang_pred", "rejected"
    )
    assert actual == [("ka", False), ("ka", True)]


def test_prediction_matches_direct_compression_and_ties_resolve_to_first_language(
    spark, dictionaries
):
    rng = random.Random(4)
    tied_dictionaries = dictionaries | {"twin": dictionaries["be"]}
    texts = [
        " ".join(random_text(rng, lang, rng.randint(1, 9)) for lang in SYLLABLES)
        for _ in range(60)
    ]
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=2048,
        dict_size=max(map(len, tied_dictionaries.values())),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )

    def get_compressed_size(text, dict_bytes):
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return len(compressor.compress(f" {text} ".encode() + bytes(32)))

    def predict_reference(text):
        sizes = {
            lang: get_compressed_size(text, dict_bytes)
            for lang, dict_bytes in tied_dictionaries.items()
        }
        best, second_best = sorted(sizes.values())[:2]
        return (
            min(sizes, key=sizes.get),
            1 - best / second_best,
            best > 0.99 * second_best,
        )

    actual = run_language_id(
        spark, texts, tied_dictionaries, "lang_pred", "score", "rejected"
    )
    assert actual == list(map(predict_reference, texts)) and ("be", 0, True) in actual


def test_dictionary_samples_whole_texts_independent_of_order_and_duplicates(labelled):
    small_dictionaries = fit_dictionaries(labelled, sample_rows=5)
    texts = collect_sorted_values(labelled.where("lang = 'ka'"), "text")
    sampled_texts = [
        text for text in texts if f" {text} ".encode() in small_dictionaries["ka"]
    ]
    assert set(small_dictionaries) == set(SYLLABLES) and len(sampled_texts) == 5
    assert len(small_dictionaries["ka"]) == len(" ".join(["", *sampled_texts, ""]))
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(3), 5)
        == small_dictionaries
    )


def test_raises_when_labels_exceed_max_languages(labelled):
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(labelled, max_languages=2)
