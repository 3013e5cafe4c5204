"""Extract the main text of web pages by removing content repeated across pages of the same host.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds long
substrings that occur on multiple distinct pages. Text covered by these substrings is boilerplate.
The main text is the remaining run of blocks around the page's unique content.

Repetition alone is not enough: ads and reader comments vary between pages, and articles quote and
copy each other. Blocks that the markup identifies as boilerplate are therefore dropped too, and
text inside the article only counts as boilerplate if most pages of the host or layout repeat it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.llm.batches import CHUNK_BYTES, with_batch_columns
from wattmark.llm.html_blocks import Block, Scope, split_into_blocks
from wattmark.llm.html_repeats import (
    RepetitionConfig,
    Shard,
    Stream,
    digest,
    host_coverage,
    find_repeated_windows,
    serialize,
    stream_key,
    deserialize,
)
from wattmark.operators.joins import join_lookup, union_all

# Streams and counts are larger than the input, so process hosts in about this many batches to limit
# disk usage.
NUM_HOST_BATCHES = 3
REPEATED_WEIGHT = 0.1
# Reader comments follow the article and may outscore it, so accept this fraction of the top weight.
ARTICLE_SHARE = 0.2
HEADLINE_ELEMENTS = ("h1", "h2")
_MAIN_CONTENT_PATTERNS = [
    re.compile(rf"""(?:<|role=["']?){name}\S*""") for name in ("article", "main")
]
# Markup that varies within a layout: numeric ids and all attribute values except class.
_PAGE_SPECIFIC = re.compile(
    r"""(?:article|entry|id|item|node|page|post)[-_]?\d+ | \d{3,}
      | (?<!class)=(?:"[^"\s]*"|'[^'\s]*'|[^>\s]*?(?=class=|>))""",
    re.VERBOSE,
)


def extract_main_text(
    pages: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    shard_pages: int = 128,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each (page_id, url, html) row.

    Repeats are counted across all distinct pages of a host. `shard_pages` and `shard_bytes` limit
    the size of each suffix array and do not affect the output. Null or empty html yields an empty
    string. Pages whose url is null or has no host are grouped as one host. Duplicate rows are
    preserved but counted as one page, and other columns are ignored.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    pages = pages.select(
        "page_id", "url", "html", _extract_host(F.col("url")).alias("host")
    )

    def compute_batch_coverage(batch_df: DataFrame) -> DataFrame:
        streams = with_batch_columns(
            batch_df,
            _parse_streams,
            "key binary, layout binary, n_bytes long, stream binary",
            html,
        )
        streams = streams.drop("page_id", "url", "html").filter("n_bytes > 0")
        return host_coverage(streams, repetition, shard_pages, shard_bytes)

    coverage_df = union_all(map(compute_batch_coverage, split_into_host_batches(pages)))
    # Parse again to avoid keeping the blocks on disk while the windows are counted.
    parsed_df = with_batch_columns(
        pages, _parse_pages, "key binary, blocks binary", html
    ).drop("html")
    output_schema = (
        pages.select("page_id", "url").schema.toNullable().add("text", "string")
    )
    return (
        join_lookup(parsed_df, coverage_df, ["host", "key"])
        .select("page_id", "url", "blocks", "coverage")
        .mapInArrow(_extract_text_batches, output_schema)
    )


def split_into_host_batches(pages: DataFrame) -> list[DataFrame]:
    """Split pages into batches by `host` hash.

    A skewed host with more than 1 / `NUM_HOST_BATCHES` of the rows gets its own batch.
    """
    total = pages.count()
    host_hash = F.xxhash64("host")
    skewed_hosts = dict(
        pages.groupBy(host_hash)
        .count()
        .filter(F.col("count") * NUM_HOST_BATCHES > total)
        .collect()
    )
    n_batches = (
        math.ceil(NUM_HOST_BATCHES * (total - sum(skewed_hosts.values())) / total)
        if total
        else 1
    )
    remaining_df = pages.filter(~host_hash.isin(*skewed_hosts))
    return [
        *(pages.filter(host_hash == skewed_hash) for skewed_hash in skewed_hosts),
        *(
            remaining_df.filter(F.pmod(host_hash, F.lit(n_batches)) == i)
            for i in range(n_batches)
        ),
    ]


def _to_stream(blocks: list[Block]) -> Stream:
    scopes = {
        i: block.scope for i, block in enumerate(blocks) if not block.scope.is_furniture
    }
    candidates = [i for i, scope in scopes.items() if scope.article is not None]
    candidates = candidates or [
        i for i, scope in scopes.items() if scope.main is not None
    ]
    min_hints = min((scopes[i].hints for i in candidates), default=0)
    main_indices = {i for i in candidates if scopes[i].hints == min_hints}
    return tuple(
        (block.tags, block.text, i in main_indices) for i, block in enumerate(blocks)
    )


def _layout_key(stream: Stream) -> bytes:
    """Fingerprint the page layout by hashing the set of tags up to its article or main element."""
    tags = " ".join(tags for tags, _, _ in stream).lower()
    end = next(
        (
            match.end()
            for pattern in _MAIN_CONTENT_PATTERNS
            if (match := pattern.search(tags))
        ),
        0,
    )
    return digest(sorted(set(_PAGE_SPECIFIC.sub("", tags[:end]).split())))


def _parse_streams(pages: pa.Array) -> list[tuple]:
    def build_row(blocks: list[Block]) -> tuple:
        stream = _to_stream(blocks)
        n_bytes = sum(len((tags + text).encode()) for tags, text, _ in stream)
        return stream_key(stream), _layout_key(stream), n_bytes, serialize(stream)

    return list(
        zip(*(build_row(split_into_blocks(page)) for page in pages.to_pylist()))
    )


def _parse_pages(pages: pa.Array) -> list[tuple]:
    def build_row(blocks: list[Block]) -> tuple:
        return stream_key(_to_stream(blocks)), serialize(
            [(b[:-1], tuple(b.scope)) for b in blocks]
        )

    return list(
        zip(*(build_row(split_into_blocks(page)) for page in pages.to_pylist()))
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with the main text of each page.

    Text can be much larger than the compressed input, so one input batch may yield several.
    """
    for batch in batches:
        texts, size = [], 0
        for end, (page, coverage) in enumerate(
            zip(batch["blocks"], batch["coverage"]), 1
        ):
            blocks = [
                Block(*fields, Scope(*scope))
                for fields, scope in deserialize(page.as_py())
            ]
            texts.append(_extract_page_text(blocks, coverage.as_py()))
            size += len(texts[-1])
            if size >= CHUNK_BYTES or end == len(batch):
                rows = batch.select(["page_id", "url"])[end - len(texts) : end]
                yield rows.append_column("text", pa.array(texts))
                texts, size = [], 0


def _extract_host(url: Column) -> Column:
    host_pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    )
    return F.coalesce(F.regexp_extract(F.lower(url), host_pattern, 1), F.lit(""))


def extract_host_texts(pages: list[str], repetition: RepetitionConfig) -> list[str]:
    """Extract the main text of each page for a single host that fits in memory."""
    parsed = [split_into_blocks(page) for page in pages]
    streams = [_to_stream(blocks) for blocks in parsed]
    distinct = dict.fromkeys(filter(None, streams))
    streams_by_layout = defaultdict(list)
    coverage = {}
    for stream in distinct:
        streams_by_layout[_layout_key(stream)].append(stream)
    if shards := [Shard(group, repetition) for group in streams_by_layout.values()]:
        repeats = find_repeated_windows(
            [shard.counts() for shard in shards], list(streams_by_layout)
        )
        for group, shard, shard_repeats in zip(
            streams_by_layout.values(), shards, repeats
        ):
            coverage.update(
                zip(group, shard.coverage(*shard_repeats, len(distinct), len(group)))
            )
    return [
        _extract_page_text(blocks, coverage.get(stream))
        for blocks, stream in zip(parsed, streams)
    ]


def _extract_page_text(blocks: list[Block], coverage: bytes | None) -> str:
    if not blocks:
        return ""
    return _Page(
        blocks, *np.frombuffer(coverage, bool).reshape(-1, len(blocks))
    ).main_text()


@dataclass(frozen=True)
class _Page:
    """A page's blocks with `repeated`, `template` and `usual` masks (see `RepetitionConfig`)."""

    blocks: list[Block]
    repeated: np.ndarray
    template: np.ndarray
    usual: np.ndarray

    def main_text(self) -> str:
        """Return the main text, preferring blocks with no boilerplate hints.

        Falls back to blocks with the same hint count as the title, which handles pages whose
        content wrapper has a label such as "content-sidebar".
        """
        scopes = {i: block.scope for i, block in enumerate(self.blocks)}
        candidates = [
            i
            for i, scope in scopes.items()
            if not scope.is_furniture and not scope.is_form
        ]
        titles = [
            i for i in candidates if scopes[i].name == "h1" and not self.template[i]
        ]
        for hints in [0, *(scopes[i].hints for i in titles[-1:])]:
            if selected := self._main_blocks(
                [i for i in candidates if scopes[i].hints == hints]
            ):
                return " ".join(self.blocks[i].text for i in selected)
        return ""

    def _main_blocks(self, candidates: list[int]) -> list[int]:
        """Select blocks from the top-scoring article or main element, or else use `_unique_run`."""
        if elements := self._elements("article", candidates) or self._elements(
            "main", candidates
        ):
            return self._without_usual(
                self._without_template(max(elements, key=self._weight))
            )
        return self._unique_run([i for i in candidates if not self.template[i]])

    def _without_template(self, article: list[int]) -> list[int]:
        """Drop template blocks, unless they cover most of the article and all of its headlines.

        In that case the article itself is duplicated across the host, so it is kept intact.
        """
        filtered = [i for i in article if not self.template[i]]
        return (
            filtered
            if self._is_half(filtered, article) or any(map(self._is_headline, filtered))
            else article
        )

    def _without_usual(self, article: list[int]) -> list[int]:
        """Drop in-content boilerplate, unless it makes up most of the prose.

        A few pages that share most of their prose are versions of one article and are kept intact.
        """
        prose = [i for i in article if not (self.usual[i] and self.blocks[i].is_links)]
        filtered = [i for i in prose if not self.usual[i]]
        return filtered if filtered and self._is_half(filtered, prose) else article

    def _is_half(self, subset: list[int], superset: list[int]) -> bool:
        subset_size, total_size = (
            sum(len(self.blocks[i].text) for i in group) for group in (subset, superset)
        )
        return 2 * subset_size >= total_size

    def _unique_run(self, candidates: list[int]) -> list[int]:
        """Select the first container at or after the title that meets the weight threshold.

        The selection is extended to include its headline and adjacent continuation blocks.
        """
        prose = [i for i in candidates if not self.blocks[i].is_links]
        title = next((i for i in prose if self.blocks[i].scope.name == "h1"), None)
        containers = self._elements(
            "containers", [i for i in prose if i >= (title or 0)]
        )
        if not containers:
            return []
        min_weight = ARTICLE_SHARE * max(map(self._weight, containers))
        seed = next(
            container
            for container in containers
            if self._weight(container) >= min_weight
        )
        path = self.blocks[seed[0]].scope.containers
        unique = {i for i in prose if not self.repeated[i]}

        def is_continuation(i: int) -> bool:
            if i not in unique:
                return False
            scope = self.blocks[i].scope
            are_both_divs = scope.name == self.blocks[seed[0]].scope.name == "div"
            are_siblings = scope.containers[:-1] == path[:-1] and isinstance(
                path[-1], int
            )
            return scope.containers[: len(path)] == path or (
                are_both_divs and are_siblings
            )

        first, last = seed[0], seed[-1]
        if title is not None:
            first = title
            unique.add(title)
        while not self._is_headline(first) and first - 1 in unique:
            if not is_continuation(first - 1) and not self._is_headline(first - 1):
                break
            first -= 1
        while is_continuation(last + 1):
            last += 1
        run = (i for i in candidates if first <= i <= last)
        return [
            i for i in run if i in unique or self.blocks[i].scope.containers == path
        ]

    def _elements(self, scope_field: str, candidates: list[int]) -> list[list[int]]:
        """Group block indices by the given `Scope` field in page order, skipping None values."""
        elements = defaultdict(list)
        for i in candidates:
            elements[getattr(self.blocks[i].scope, scope_field)].append(i)
        return [indices for element, indices in elements.items() if element is not None]

    def _weight(self, indices: list[int]) -> float:
        return sum(
            len(self.blocks[i].text) * (REPEATED_WEIGHT if self.repeated[i] else 1)
            for i in indices
            if not self.template[i] and not self.blocks[i].is_links
        )

    def _is_headline(self, i: int) -> bool:
        return self.blocks[i].scope.name in HEADLINE_ELEMENTS
