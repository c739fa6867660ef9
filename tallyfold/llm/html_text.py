"""Extract the main text of web pages by two-pass block classification (based on Pomikalek, 2011).

The first pass is context-free: a block is bad if it is mostly links or marked as boilerplate,
ambiguous if it is short, and otherwise good or bad depending on its stop word density. A block of
one or two sentences may lack stop words by chance, so it stays ambiguous. The second pass resolves
ambiguous blocks from their nearest good or bad neighbours. Both passes are per-row array
expressions, so no shuffle is needed.

If a page has article markup, only blocks inside the article are candidates and the rules are more
lenient: low stop word density makes a block ambiguous, the article boundaries count as good
neighbours, and one good neighbour is enough.

Otherwise, copyright lines and the page boundaries count as bad, and an ambiguous block takes the
label of the neighbour with which it shares the deeper common ancestor. At equal depth, a paragraph,
heading or list item takes the label of the neighbour fewer blocks away (good wins ties), while
other text needs a good neighbour on both sides.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tallyfold.llm.frames import map_text_batches
from tallyfold.llm.html_blocks import ARTICLE, FURNITURE, TextBlock, split_blocks
from tallyfold.llm.texts import Texts

BLOCKS_SCHEMA = (
    "blocks array<struct<text string, link_density double, zone string, "
    "shared_depth int, in_prose_tag boolean>>"
)
GOOD, BAD, AMBIGUOUS = "good", "bad", "ambiguous"
SENTENCE_END_PATTERN = r"[.!?…][\p{Pf}\p{Pe}\x22']?$"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his if in is it its not of on or "
    "she than that the their they this to was we were what when which who will with would you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich "
    "im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu "
    "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas "
    "plus pour que qui se son sont sur un une vous "
    "al como con de del el en es la las lo los más no o para pero por que se su sus "
    "un una y".split()
)


def extract_main_text(
    pages: DataFrame,
    *,
    min_chars: int = 70,
    long_chars: int = 200,
    min_stop_word_density: float = 0.1,
    max_link_density: float = 0.5,
    stop_words: Collection[str] = STOP_WORDS,
    html_col: str = "html",
) -> DataFrame:
    """Add ``text`` (each page's good blocks, separated by blank lines) and its length ``n_chars``.

    Blocks with fewer than ``min_chars`` characters count as short. Blocks with at least
    ``long_chars`` are never treated as copyright lines or as sentences lacking stop words by chance.

    Malformed pages yield whatever text can be recovered. Null or empty pages, and pages with no good
    block, yield an empty string. Pages are processed independently, so duplicates are preserved and
    empty input produces empty output. Input columns named ``text`` or ``n_chars`` are overwritten.
    """
    df = pages.toDF(*[f"input_{name}" for name in pages.columns])
    df = map_text_batches(df, f"input_{html_col}", _parse_page_blocks, BLOCKS_SCHEMA)
    has_article = col("marked")

    def is_link_heavy(block: Column) -> Column:
        return block.link_density > max_link_density

    def classify_block(block: Column) -> Column:
        words = regexp_extract_all(lower(block.text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        stop_word_count = size(
            F.filter(words, lambda word: word.isin(sorted(stop_words)))
        )
        below_long_chars = length(block.text) < long_chars
        return (
            when(is_link_heavy(block) | (block.zone == FURNITURE), BAD)
            .when(~has_article & below_long_chars & block.text.contains("©"), BAD)
            .when(length(block.text) < min_chars, AMBIGUOUS)
            .when(
                stop_word_count
                >= min_stop_word_density * greatest(size(words), lit(1)),
                GOOD,
            )
            .when(
                has_article
                | (below_long_chars & block.text.rlike(SENTENCE_END_PATTERN)),
                AMBIGUOUS,
            )
            .otherwise(BAD)
        )

    derived_cols = {
        "marked": exists(
            "blocks", lambda block: (block.zone == ARTICLE) & ~is_link_heavy(block)
        ),
        "candidates": F.filter(
            "blocks", lambda block: ~has_article | (block.zone == ARTICLE)
        ),
        "labels": transform("candidates", classify_block),
        "seams": _boundary_depths(col("candidates.shared_depth")),
        "starts": array_compact(transform("labels", _index_if_label_changed)),
        "verdicts": flatten(
            transform(
                transform("starts", _describe_label_run), _classify_run_by_context
            )
        ),
        "text": array_join(
            zip_with(
                "candidates",
                "verdicts",
                lambda block, is_good: when(is_good, block.text),
            ),
            "\n\n",
        ),
        "n_chars": length("text").cast("long"),
    }
    for name, expr in derived_cols.items():
        df = df.withColumn(name, expr)
    df = df.drop("blocks", *list(derived_cols)[:-2], "input_text", "input_n_chars")
    return df.toDF(*[name.removeprefix("input_") for name in df.columns])


def _parse_page_blocks(pages: Texts) -> list[list[list[TextBlock]]]:
    return [[split_blocks(page) for page in pages.strings()]]


def _boundary_depths(shared_depths: Column) -> Column:
    """Return the DOM depth of the boundary before each block and after the last one.

    The two outer boundaries take the minimum depth of the inner ones.
    """
    inner_depths = F.filter(shared_depths, lambda _, place: place > 0)
    outer_depth = array(coalesce(array_min(inner_depths), lit(0)))
    return concat(outer_depth, inner_depths, outer_depth)


def _index_if_label_changed(label: Column, place: Column) -> Column:
    return when(~label.eqNullSafe(get("labels", place - 1)), place)


def _describe_label_run(start: Column, number: Column) -> Column:
    """Return a struct describing a run of equal labels.

    It holds the run's range, whether each neighbour is good, and the indices of the first and last
    boundaries at the run's minimum depth.
    """
    end = coalesce(get("starts", number + 1), size("labels"))
    depths = transform(sequence(start, end), lambda place: get("seams", place))

    def is_good(place: Column) -> Column:
        return coalesce(get("labels", place) == GOOD, col("marked"))

    return struct(
        start.alias("start"),
        end.alias("end"),
        is_good(start - 1).alias("before"),
        is_good(end).alias("after"),
        (start + array_position(depths, array_min(depths)) - 1).alias("first_cut"),
        (end - array_position(reverse(depths), array_min(depths)) + 1).alias(
            "last_cut"
        ),
    )


def _classify_run_by_context(run: Column) -> Column:
    """Return whether each block in a run is good, resolving ambiguous runs from their neighbours.

    The neighbours of an ambiguous run are always already labelled good or bad.
    """

    def is_good(place: Column) -> Column:
        label = get("labels", place)
        midpoint_offset = 2 * place + 1 - run.start - run.end
        return (
            when(label != AMBIGUOUS, label == GOOD)
            .when(col("marked"), run.before | run.after)
            .when(place < run.first_cut, run.before)
            .when(place >= run.last_cut, run.after)
            .when(~get("candidates", place).in_prose_tag, run.before & run.after)
            .otherwise(
                (run.before & (midpoint_offset <= 0))
                | (run.after & (midpoint_offset >= 0))
            )
        )

    return transform(sequence(run.start, run.end - 1), is_good)
