"""Publish all dashboard datasets as one consistent set of JSON files for a static site.

Each publication first writes its datasets to ``<site>/data/<id>/<dataset>/`` as JSON Lines. It then commits a
manifest, ``<site>/editions/<n>.json``, with each dataset's schema and ordered file list. Publications are numbered
consecutively from 1, and the dashboard shows the highest it finds. Files are immutable, so they can be cached
indefinitely, and a failed run leaves the previous publication intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import Folder, escape_glob
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators import overview, playbacks
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.reports import VIEWS
from tallyhouse.session import run_in_parallel, staged
from tallyhouse.warehouse import catalog
from tallyhouse.warehouse.table import Warehouse

SOURCE_TABLES = (
    *(
        catalog.STORE_DAILY,
        catalog.EVENT_COUNTS,
        catalog.USER_BEHAVIOR,
        catalog.CHANNEL_DAILY,
        catalog.VIDEO_CATALOG,
    ),
    *(
        catalog.SEARCH_KEYWORDS,
        catalog.GOOGLE_CAMPAIGNS,
        catalog.META_CAMPAIGNS,
        catalog.REDDIT_CAMPAIGNS,
    ),
)


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's display sort ``order``, and the column ``summed`` as a control total to validate a publication."""

    order: tuple[str, ...]
    summed: str


_CHECKPOINT_ORDER = f"array_position(array({', '.join(map(literal, playbacks.CHECKPOINTS))}), checkpoint)"
DATASETS = {
    "dashboard_series": DatasetSpec(("date",), "sessions"),
    "dashboard_keywords": DatasetSpec(("rank",), "impressions"),
    "dashboard_videos": DatasetSpec(("channel_id", "rank"), "views"),
    "paid_organic_daily": DatasetSpec(("date",), "organic_impressions"),
    "paid_organic_total": DatasetSpec(("impressions",), "organic_impressions"),
    "download_attribution": DatasetSpec(("-downloads", "source"), "downloads"),
    "weekly_rollup": DatasetSpec(("week_start",), "downloads"),
    "spend_by_channel": DatasetSpec(("-spend", "channel"), "spend"),
    "acquisition_funnel": DatasetSpec(("stage_no",), "total"),
    "audience_retention": DatasetSpec(("video_id", _CHECKPOINT_ORDER), "retained"),
    "audience_age_bands": DatasetSpec(("age_band",), "views"),
}


@dataclass(frozen=True)
class Publication:
    """A committed publication. ``contents`` is its manifest: each dataset's ``columns`` (with types) and ``files``."""

    site: Folder
    number: int
    contents: Mapping[str, Mapping]

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from its published files."""
        columns = self.contents[dataset]["columns"]
        files = self.contents[dataset]["files"]
        reader = self.site.spark.read.schema(
            ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        )
        return reader.json(
            [escape_glob((self.site / file).path) for file in files], mode="FAILFAST"
        )

    def summary(self) -> DataFrame:
        """Compute each dataset's ``published_rows`` and ``total`` from its files, plus the main chart's end date."""
        stats_df = union_by_name(
            self.read(name).agg(
                *aliased_columns(
                    dataset=literal(name),
                    published_rows="count(*)",
                    total=f"CAST(coalesce(sum(CAST({spec.summed} AS DECIMAL(28,2))), 0) AS DECIMAL(38,2))",
                    last_day=(
                        "max(last_updated)"
                        if "last_updated" in self.contents[name]["columns"]
                        else "date(NULL)"
                    ),
                )
            )
            for name, spec in DATASETS.items()
        )
        return stats_df.selectExpr(
            "* EXCEPT (last_day)", "max(last_day) OVER () AS last_updated"
        )


def publish(warehouse: Warehouse, playbacks_df: DataFrame, site: Folder) -> Publication:
    """Publish to ``site`` from a snapshot of the tables taken at the start, so concurrent merges have no effect."""
    datasets = _build_datasets(warehouse.snapshot(SOURCE_TABLES), playbacks_df)
    folder = f"data/{uuid.uuid4().hex}"

    def write_json(name: str) -> dict:
        target = site / f"{folder}/{name}"
        # Stage the dataset because a global sort reads its input twice, once to sample the range partition bounds.
        with staged(warehouse.spark, datasets[name]) as staged_df:
            sorted_df = staged_df.orderBy(*map(F.expr, DATASETS[name].order))
            sorted_df.write.json(
                target.path, compression="none", ignoreNullFields=False
            )
        files = [f"{folder}/{name}/{file}" for (file,) in sorted(target.find("part-*"))]
        return {"columns": dict(datasets[name].dtypes), "files": files}

    manifest = dict(
        zip(
            DATASETS,
            run_in_parallel(
                warehouse.spark, [partial(write_json, name) for name in DATASETS]
            ),
        )
    )
    number = _latest_publication_number(site) + 1
    temp_manifest_path = site / f"{folder}/edition.json"
    temp_manifest_path.write_text(json.dumps(manifest, indent=1))
    (site / "editions").create()
    temp_manifest_path.move_to(site / f"editions/{number}.json")
    return Publication(site, number, manifest)


def get_latest_publication(site: Folder) -> Publication | None:
    """Return the publication that the dashboard currently shows, or ``None`` if nothing has been published."""
    number = _latest_publication_number(site)
    return (
        Publication(
            site, number, json.loads((site / f"editions/{number}.json").read_text())
        )
        if number
        else None
    )


def _latest_publication_number(site: Folder) -> int:
    return max(
        (
            int(name.removesuffix(".json"))
            for _, name in site.find("editions/[0-9]*.json")
        ),
        default=0,
    )


def _build_datasets(
    warehouse: Warehouse, playbacks_df: DataFrame
) -> dict[str, DataFrame]:
    store_df, keywords_df = (
        warehouse[spec].read()
        for spec in (catalog.STORE_DAILY, catalog.SEARCH_KEYWORDS)
    )
    installs_df = playbacks.daily_video_installs(playbacks_df)
    return {name: VIEWS[name](warehouse) for name in DATASETS if name in VIEWS} | {
        "download_attribution": overview.download_attribution(
            store_df, keywords_df, installs_df
        ),
        "audience_retention": playbacks.audience_retention(playbacks_df),
        "audience_age_bands": playbacks.audience_age_bands(playbacks_df),
    }
