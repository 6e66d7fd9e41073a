"""Run corpus stages sequentially with checkpoints, so an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.corpus import read_table, text_or_empty
from ratemill.operators.relational import union_all
from ratemill.sources import files
from ratemill.sources.scratch import scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StagedRun:
    """A run of `stages` over the documents in `corpus`, checkpointing each output as Parquet in the shared `folder`.

    Existing checkpoints are reused without validation, so use a new folder whenever the corpus or a stage changes.
    """

    spark: SparkSession
    stages: Sequence[Stage]
    corpus: str
    folder: str

    def finish(self) -> DataFrame:
        """Run the stages that have no checkpoint and return the final output. Scratch space is freed after each stage."""
        for step, (_, stage) in enumerate(self.stages, start=1):
            if not files.exists(self.spark, self._path(step)):
                with scratch_scope(), files.written_whole(
                    self.spark, self._path(step)
                ) as staging_path:
                    stage(self.spark, self.after(step - 1), self.corpus).write.parquet(
                        staging_path
                    )
        return self.after(len(self.stages))

    def after(self, step: int) -> DataFrame:
        """Read the output of the given step, or the input documents for step 0."""
        if step == 0:
            return read_table(self.spark, self.corpus, "documents")
        return self.spark.read.parquet(files.as_glob(self._path(step)))

    def funnel(self, *group_cols: str) -> DataFrame:
        """Return the `n_docs` and `n_bytes` of text remaining after each `step` and `stage`, optionally by `group_cols`.

        Step 0 is the input. Duplicate rows are each counted, and null texts count as zero bytes.
        """
        totals = F.count("*").alias("n_docs"), F.zeroifnull(
            F.sum(F.octet_length(text_or_empty()))
        ).alias("n_bytes")
        stage_names = ["input", *(name for name, _ in self.stages)]
        stage_counts = (
            self.after(step).groupBy(*group_cols).agg(*totals)
            for step in range(len(stage_names))
        )
        return union_all(
            df.select(
                F.lit(step).alias("step"), F.lit(stage_names[step]).alias("stage"), "*"
            )
            for step, df in enumerate(stage_counts)
        )

    def _path(self, step: int) -> str:
        return f"{self.folder}/{step}_{self.stages[step - 1][0]}"
