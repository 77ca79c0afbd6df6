"""Extract the main text of web pages by diffing each page against pages with similar URLs.

Each host's pages are sorted by path, since adjacent pages tend to share a template. A page's lines
are aligned with those of its two nearest neighbours by longest common subsequence (LCS), and lines
shared with both are removed as boilerplate.

Diffing misses boilerplate that varies between pages, such as ads and comments, and would remove a
paragraph shared by neighbouring articles. Markup therefore takes precedence wherever it identifies
a line as boilerplate or article prose.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from musterbook.llm.alignment import lcs_indices
from musterbook.llm.html_lines import Line, LineType, extract_page_lines
from musterbook.llm.runtime import named, prepare_workers, sanitize_utf8, workspace
from musterbook.operators.joins import join_dimension
from musterbook.operators.ranking import add_global_rank
from musterbook.scratch import materialize

NUM_REFERENCE_PAGES = 2
PAGES_PER_GROUP = 128

# Matches scheme, user, host (group 1), port, and path with query (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_CONTENT_TYPE = pa.struct(
    {"lines": pa.list_(pa.string()), "prose": pa.list_(pa.int32())}
)


def extract_main_text(
    pages: DataFrame, trust_markup: bool = True, run_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Replace `html` with `text`: the non-boilerplate lines in order, separated by blank lines.

    Host and path are parsed from `url`. If `trust_markup` is false, only diffing is used. Each
    input row produces one output row with its other columns preserved, except that an existing
    `text` column is overwritten. Null or empty HTML produces empty text. A page is not diffed if it
    has no host or is the only page on its host. Duplicates of a page are not used as its reference
    pages and produce the same text.

    Pages are processed in groups of `run_pages` neighbours, so large hosts do not cause skew. Only
    lines and their hashes are shuffled, never the HTML.
    """
    with workspace(prepare_workers(pages.sparkSession)) as persist:
        template_lines = persist(_find_shared_lines(pages, run_pages))

    @F.arrow_udf("lines array<string>, prose array<int>")
    def parse_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_content(html, trust_markup) for html in htmls.to_pylist()],
            _CONTENT_TYPE,
        )

    parsed = pages.select(
        _page_key().alias("page"),
        parse_pages(sanitize_utf8("html")).alias("content"),
        F.struct(*map(named, pages.drop("text", "html").columns)).alias("row"),
    )
    indices = F.transform("content.lines", lambda line, i: i)
    drop_indices = F.array_except(F.coalesce("shared", F.array()), "content.prose")
    main_lines = F.transform(
        F.array_except(indices, drop_indices), lambda i: F.get("content.lines", i)
    )
    text = F.array_join(main_lines, "\n\n")
    return join_dimension(parsed, template_lines, "page", "left").select(
        "row.*", text.alias("text")
    )


def _parse_content(
    html: str | None, trust_markup: bool
) -> tuple[list[str | None], list[int]]:
    """Return a page's lines (null where marked as boilerplate) and its article prose indices."""
    lines = extract_page_lines(html)
    if not trust_markup:
        return [line.text for line in lines], []
    texts = [None if line.zone is LineType.FURNITURE else line.text for line in lines]
    return texts, [
        i for i, line in enumerate(lines) if line.zone is LineType.ARTICLE_PROSE
    ]


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", _URL_PATTERN, 1))


def _page_key() -> Column:
    """Build a join key that is the same for exact duplicates within a host."""
    return F.struct(
        F.xxhash64(_extract_host()).alias("host"), F.xxhash64("html").alias("html")
    )


def _find_shared_lines(pages: DataFrame, run_pages: int) -> DataFrame:
    """Return each `page` that has template lines, with their indices in `shared`.

    Shuffles line hashes instead of line text.
    """

    @F.arrow_udf("array<long>")
    def hash_lines(htmls: pa.Array) -> pa.Array:
        hashes = [
            list(map(_hash_line, extract_page_lines(html)))
            for html in htmls.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    hashed_pages = materialize(
        pages.filter(_extract_host() != "")
        .select(
            _page_key().alias("page"),
            F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
            hash_lines(sanitize_utf8("html")).alias("lines"),
        )
        .groupBy("page")
        .agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    )
    ranked_pages = add_global_rank(
        hashed_pages.filter(F.size("lines") > 0),
        "place",
        ["page.host", "path", "page.html"],
    )
    # Replicate pages near a group boundary into the adjacent group to serve as reference pages.
    group_ids = [
        F.expr(f"(place + {step}) div {run_pages}")
        for step in (-NUM_REFERENCE_PAGES, 0, NUM_REFERENCE_PAGES)
    ]
    return (
        ranked_pages.withColumn(
            "run", F.explode(F.sequence(group_ids[0], group_ids[2]))
        )
        .withColumn("is_lent", F.col("run") != group_ids[1])
        .groupBy("run")
        .applyInArrow(
            _align_page_group, "page struct<host: long, html: long>, shared array<int>"
        )
        .filter(F.size("shared") > 0)
    )


def _hash_line(line: Line) -> int:
    """Hash a line's text. The hash is negative for lines marked as boilerplate."""
    digest = xxh3_64_intdigest(line.text.encode()) >> 1
    return ~digest if line.zone is LineType.FURNITURE else digest


def _align_page_group(run: pa.Table) -> pa.Table:
    run = run.sort_by("place")
    pages = run.to_pylist()
    template_lines = [
        (
            []
            if page["is_lent"]
            else _find_template_lines(page, _rank_neighbour_pages(pages, i))
        )
        for i, page in enumerate(pages)
    ]
    return pa.table(
        {"page": run["page"], "shared": pa.array(template_lines, pa.list_(pa.int32()))}
    )


def _rank_neighbour_pages(pages: list[dict], index: int) -> list[dict]:
    """Return a page's neighbours on the same host, longest common path prefix first."""
    page = pages[index]
    indices = [
        index + step * sign
        for step in range(1, NUM_REFERENCE_PAGES + 1)
        for sign in (-1, 1)
    ]
    neighbours = [pages[i] for i in indices if 0 <= i < len(pages)]
    neighbours = [
        other for other in neighbours if other["page"]["host"] == page["page"]["host"]
    ]
    return sorted(
        neighbours, key=lambda other: -len(commonprefix([page["path"], other["path"]]))
    )


def _find_template_lines(page: dict, neighbours: list[dict]) -> list[int]:
    """Return the indices of the lines shared with all of the nearest reference pages.

    Neighbours containing all of the page's non-boilerplate lines are skipped as duplicates.
    """
    content_indices = {i for i, line in enumerate(page["lines"]) if line >= 0}
    alignments = []
    for other in neighbours:
        matched_indices = set(lcs_indices(page["lines"], other["lines"]))
        if not content_indices <= matched_indices:
            alignments.append(matched_indices)
        if len(alignments) == NUM_REFERENCE_PAGES:
            break
    return sorted(set.intersection(*alignments)) if alignments else []
