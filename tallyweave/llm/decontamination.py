"""Benchmark passages found in documents through a positional inverted index.

Every window of a benchmark item holds one term that is rarest in the corpus.
The documents' postings of those terms (word position and the words around it)
are stored; laid over the item at the term's offset, they give each place where
the passage can be, and the neighbouring terms, compared at their own offsets,
tell how far document and item run alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.text import NON_WORD, as_files, stored, text_of, with_locator, words_of

# Terms searched for in one pass over the documents; more are searched in further passes.
TERMS_PER_PASS = 20_000


def _term_blocks(terms: DataFrame) -> list[list[str]]:
    """The terms in blocks of bounded size, so that a block can travel in the query plan."""
    blocks = terms.count() // TERMS_PER_PASS + 1
    number = F.pmod(F.xxhash64("term"), F.lit(blocks))
    return [[r["term"] for r in terms.where(number == b).select("term").collect()] for b in range(blocks)]


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _equal_run(ours: Column, theirs: Column) -> Column:
    """Length of the common beginning of two arrays of words."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same).cast("long"))


def rarest_terms(documents: DataFrame, items: DataFrame, window: int, whole: bool = True, most: int = 1) -> DataFrame:
    """Per item and window its ``most`` terms rarest in the documents: ``item, item_words, term, offset``.

    Windows with a term that no document has cannot occur and are left out,
    unless ``whole`` is false: then such terms are passed over.  Neighbouring
    windows mostly share their rarest term.
    """
    places = items.select("item", "item_words", F.posexplode("item_words").alias("offset", "term"))
    frequencies = _union([
        documents.select(F.explode(F.filter("words", lambda w: w.isin(block))).alias("term")).groupBy("term").count()
        for block in _term_blocks(places.select("term").distinct())
    ])
    first = F.sequence(
        F.greatest(F.col("offset") - window + 1, F.lit(0)),
        F.least(F.col("offset"), F.greatest(F.size("item_words") - window, F.lit(0))),
    )
    ranked = places.join(frequencies, "term", "left" if whole else "inner").select("*", F.explode(first).alias("start"))
    place = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")
    rarest = F.array(F.min(place)) if most == 1 else F.slice(F.array_sort(F.collect_list(place)), 1, most)
    return (
        ranked.groupBy("item", "item_words", "start").agg(rarest.alias("places"))
        .select("item", "item_words", F.explode("places").alias("rarest"))
        .where("rarest.count > 0").select("item", "item_words", "rarest.term", "rarest.offset").distinct()
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    near: int | None = None,
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """Places where ``window`` consecutive words of an item occur in a document.

    Returns ``locator``, ``item``, ``first`` and ``last`` (word positions in the
    document) and ``phrase``, which is true for such exact matches.  An item of
    fewer words counts as one window.  With ``near``, places follow where at
    least that many different words of the item's window lie around one of its
    rarest terms in any order; their ``phrase`` is false.

    Null and empty texts have no words and match nothing.
    """
    documents = with_locator(docs).select("locator", words_of(text_of(F.col("document")[text])).alias("words"))
    items = benchmark.select(
        benchmark[item].alias("item"), words_of(text_of(benchmark[text])).alias("item_words")
    ).distinct().where(F.size("item_words") > 0)
    # Of so many terms, a window with ``near`` words left still has one.
    most = 1 if near is None else max(window - near + 1, 1)
    anchors = stored(rarest_terms(documents, items, window, whole=near is None, most=most), "rarest-terms")

    reach = window - 1

    def posting(at: Column) -> Column:
        return F.struct(
            at.alias("position"),
            F.get("words", at).alias("term"),
            F.reverse(F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))).alias("before"),
            F.slice("words", at + 2, reach).alias("after"),
        )

    def postings(block: list[str]) -> DataFrame:
        positions = F.array_compact(F.transform("words", lambda w, at: F.when(w.isin(block), at)))
        return documents.select("locator", F.explode(F.transform(positions, posting)).alias("posting"))

    index = stored(_union([postings(b) for b in _term_blocks(anchors.select("term").distinct())]), "postings")
    length, at = F.size("item_words"), F.col("offset")
    left = F.reverse(F.slice("item_words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))
    right = F.slice("item_words", at + 2, reach)
    laid = index.select("locator", "posting.*").join(anchors, "term").select(
        "locator",
        "item",
        "position",
        _equal_run(F.col("before"), left).alias("back"),
        _equal_run(F.col("after"), right).alias("on"),
        F.least(length, F.lit(window)).alias("needed"),
        F.size(F.array_intersect(F.concat("before", "after"), F.concat(left, right))).alias("around"),
    )
    phrase = F.col("back") + F.col("on") + 1 >= F.col("needed")
    return laid.where(phrase if near is None else phrase | (F.col("around") + 1 >= near)).select(
        "locator",
        "item",
        F.when(phrase, F.col("position") - F.col("back")).otherwise(F.col("position")).alias("first"),
        F.when(phrase, F.col("position") + F.col("on")).otherwise(F.col("position")).alias("last"),
        phrase.alias("phrase"),
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``locator``, key, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any matching passage, ``items`` lists the
    matched items' ids as sorted strings (items without an id are not listed).
    A document is contaminated when at least one in ``one_in`` of its words is hit.
    """
    docs = as_files(docs)
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("upto"))

    def cover(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["last"] - F.greatest(span["first"] - 1, so_far["upto"]), F.lit(0))
        return F.struct((so_far["hit"] + new).alias("hit"), F.greatest(so_far["upto"], span["last"]).alias("upto"))

    found = (
        find_passages(docs, benchmark, window, text=text).groupBy("locator")
        .agg(F.aggregate(spans, none, cover)["hit"].alias("hits"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("found"))
    )
    sizes = with_locator(docs).select(
        "locator",
        F.col("document")[key].alias(key),
        F.size(F.array_remove(F.split(text_of(F.col("document")[text]), NON_WORD), "")).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("hits", F.lit(0))
    return sizes.join(found, "locator", "left").select(
        "locator",
        key,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents, with their own columns, that are not contaminated."""
    docs = as_files(docs)
    bad = contamination(docs, benchmark, window, one_in).where("contaminated").select("locator")
    return with_locator(docs).join(bad, "locator", "left_anti").select("document.*")
