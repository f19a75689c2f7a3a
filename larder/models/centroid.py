"""Nearest-centroid model parameters, used to build Spark scoring expressions."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from larder.schema import VECTOR_COLUMN

STAGED, BARE = "staged", "bare"
EUCLIDEAN, COSINE = "euclidean", "cosine"


@dataclass(frozen=True)
class ModelInput:
    """Preprocessing for one feature: impute with `fill`, subtract `shift` and divide by `scale`."""

    measure: str
    fill: float
    shift: float
    scale: float

    def __post_init__(self):
        if (
            not all(map(math.isfinite, (self.fill, self.shift, self.scale)))
            or self.scale <= 0
        ):
            raise ValueError(f"{self} needs finite numbers and a positive scale")


@dataclass(frozen=True)
class CentroidModel:
    """Cluster centroids, labelled by their zero-based index.

    A *staged* model builds each row's feature vector from its measures as specified by `inputs`. A
    *bare* model has no inputs and reads a precomputed feature vector from `vector_column`.
    """

    centres: tuple[tuple[float, ...], ...]
    inputs: tuple[ModelInput, ...] = ()
    metric: str = EUCLIDEAN
    vector_column: str = VECTOR_COLUMN

    def __post_init__(self):
        centres = tuple(tuple(map(float, centre)) for centre in self.centres)
        object.__setattr__(self, "centres", centres)
        object.__setattr__(self, "inputs", tuple(self.inputs))
        if self.metric not in (EUCLIDEAN, COSINE):
            raise ValueError(f"unknown metric {self.metric!r}")
        if len(set(map(len, centres))) != 1 or not centres[0]:
            raise ValueError("a model needs one or more centres of one length")
        if self.inputs and len(self.inputs) != self.dimensions:
            raise ValueError("a staged model needs one input per coordinate")
        if not all(math.isfinite(value) for centre in centres for value in centre):
            raise ValueError("centres must be finite")
        if self.metric == COSINE and not all(map(any, centres)):
            raise ValueError("a zero centre has no direction")

    @property
    def kind(self) -> str:
        """The model type: `staged` or `bare`."""
        return STAGED if self.inputs else BARE

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def dimensions(self) -> int:
        """The length of the feature vector."""
        return len(self.centres[0])

    @property
    def measures(self) -> tuple[str, ...]:
        """The source measure for each feature of a staged model."""
        return tuple(model_input.measure for model_input in self.inputs)

    def with_centres(self, centres: Iterable[Iterable[float]]) -> Self:
        """Return a copy with new centroids and the same preprocessing."""
        return replace(self, centres=tuple(centres))

    def to_dict(self) -> dict[str, Any]:
        """Convert the model to a JSON-serializable dict."""
        return {"kind": self.kind, **asdict(self)}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        """Build a model from `to_dict` output or a model table row."""
        input_specs = data["inputs"] if data["kind"] == STAGED else ()
        return cls(
            centres=data["centres"],
            inputs=tuple(ModelInput(**spec) for spec in input_specs),
            metric=data["metric"],
            vector_column=data.get("vector_column", VECTOR_COLUMN),
        )
