"""JSON persistence for fitted models and checkpoints of in-progress fits."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from funnelfit.operators.choice.model import CaseSummary, FittedModel
from funnelfit.operators.choice.segments import SegmentModel
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.sources.files import HadoopDirectory, VersionLog


class ModelStore:
    """A store of named models under ``path``. Saving adds a version; loading reads the latest."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def _append(self, name: str, document: dict) -> None:
        version_log = VersionLog(self._folder, name)
        version_log.write(version_log.latest() + 1, document)

    def _newest(self, name: str) -> dict | None:
        version_log = VersionLog(self._folder, name)
        if not (version := version_log.latest()):
            return None
        document = version_log.read(version)
        return document | {
            "spec": ChoiceSpec(**document["spec"]),
            "cases": CaseSummary(**document["cases"]),
        }

    def save(self, name: str, model: FittedModel) -> None:
        """Save a model, including its flags for manual inspection of the file."""
        self._append(name, {**asdict(model), "flags": model.flags})

    def load(self, name: str) -> FittedModel | None:
        """Load the latest version of the named model, or return None if not found."""
        if document := self._newest(name):
            del document["flags"]
            return FittedModel(**document)
        return None

    def save_segments(self, name: str, model: SegmentModel) -> None:
        """Save a latent-class model."""
        self._append(name, asdict(model))

    def load_segments(self, name: str) -> SegmentModel | None:
        """Load the latest version of the named latent-class model, or return None if not found."""
        document = self._newest(name)
        return SegmentModel(**document) if document else None

    def save_progress(
        self, name: str, spec: ChoiceSpec, cases: CaseSummary, params: np.ndarray
    ) -> None:
        """Checkpoint the parameter vector of an in-progress fit."""
        document = {
            "spec": asdict(spec),
            "cases": asdict(cases),
            "point": params.tolist(),
        }
        self._append(f"{name}/progress", document)

    def load_progress(
        self, name: str, spec: ChoiceSpec, cases: CaseSummary
    ) -> np.ndarray | None:
        """Return the latest checkpoint's parameters if it matches ``spec`` and ``cases``."""
        document = self._newest(f"{name}/progress")
        if document and (document["spec"], document["cases"]) == (spec, cases):
            return np.array(document["point"])
        return None
