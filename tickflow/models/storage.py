"""JSON persistence for models and their evaluations."""

import json
from dataclasses import asdict
from typing import ClassVar, Self

from tickflow.sources.folders import Folder


class PersistenceMixin:
    """Saves and loads a JSON-serializable dataclass as `file_name` in a model's folder."""

    file_name: ClassVar[str] = "model.json"

    def save(self, folder: Folder) -> None:
        """Write this instance to `folder` as JSON. Use a new folder for every training run."""
        folder.write_text(self.file_name, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load an instance previously saved to `folder`."""
        return cls(**json.loads(folder.read_text(cls.file_name)))
