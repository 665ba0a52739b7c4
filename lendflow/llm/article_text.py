"""Article text of web pages, from the container path that each host's pages agree on.

Every page votes for its deepest container that holds all of its running text, named by a generalised
tag-class path. The path with the most text behind it wins the host, and the host's pages are read
again through it. Pages where it holds less than their own best container, or whose host is unknown,
are read through their own, so no text is lost to the vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import annotate, unused_names
from lendflow.llm.html_blocks import best_path, runs, text_sizes, text_under
from lendflow.llm.urls import host_of
from lendflow.session import materialize


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, article_path``: the winning container path of every host."""

    def compute(texts: list[bytes]) -> list[list]:
        sizes = [text_sizes(list(runs(t.decode("utf-8", "replace")))) for t in texts]
        best = [best_path(own) for own in sizes]
        return [best, [own.get(path, 0) for own, path in zip(sizes, best, strict=True)]]

    source = pages.select(host_of(url).alias("host"), F.col(html).alias("html")).where("host <> ''")
    votes = annotate(source, "html", "path string, score long", compute).where("path <> ''")
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    # Equal totals go to the first path in the alphabet.
    best = F.min(F.struct((-F.col("score")).alias("rank"), "path")).alias("best")
    return totals.groupBy("host").agg(best).select("host", F.col("best.path").alias("article_path"))


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``article_text``, the main text without menus, notices, comments or markup.

    NULL and empty pages, and pages without running text, have an empty text. Every row is kept;
    input columns named ``article_text`` or ``article_path`` are replaced. The winning paths, one
    row per host, are written before they are joined: Spark then knows their size, and shuffles the
    pages only if the hosts are too many to broadcast.
    """
    winners, _ = materialize(host_paths(pages, url, html), "host-paths")
    pages = pages.drop("article_text", "article_path")
    host, packed_page = unused_names(pages, "winning_host", "packed_page")
    winners = winners.withColumnRenamed("host", host)
    joined = pages.join(winners, host_of(url) == F.col(host), "left").drop(host)
    packed = F.concat_ws("\n", F.coalesce("article_path", F.lit("")), F.coalesce(html, F.lit("")))

    def compute(texts: list[bytes]) -> list[list]:
        found = []
        for value in texts:
            path, _, page = value.decode("utf-8", "replace").partition("\n")
            blocks = list(runs(page))
            sizes = text_sizes(blocks)
            own = best_path(sizes)
            if own is not None and (not path or sizes.get(path, 0) < sizes[own]):
                path = own
            found.append(text_under(blocks, path) if path or own is not None else "")
        return [found]

    read = annotate(joined.withColumn(packed_page, packed), packed_page, "article_text string", compute)
    return read.drop(packed_page)
