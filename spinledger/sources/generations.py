"""Versioned directories that can be reset or replaced atomically."""

from __future__ import annotations

from spinledger.sources.storage import Location
from spinledger.workspace import register_owned_folder, remove_if_owned

_PREFIX = "generation_"


class Generations:
    """Numbered directories under `home`, of which only the latest is active."""

    def __init__(self, home: Location):
        self._home = home

    def _numbers(self) -> list[int]:
        names = (name for name in self._home.names() if name.startswith(_PREFIX))
        return sorted(int(name.removeprefix(_PREFIX)) for name in names)

    def _folder(self, generation: int) -> Location:
        return self._home / f"{_PREFIX}{generation}"

    def current(self) -> Location:
        """Return the active generation's directory, creating one if none exists."""
        generations = self._numbers()
        return self._folder(generations[-1]) if generations else self.advance()

    def advance(self, staging_dir: Location | None = None) -> Location:
        """Start a generation, empty or from `staging_dir`, and delete this run's older ones."""
        previous_generations = self._numbers()
        new_dir = self._folder(max(previous_generations, default=-1) + 1)
        if staging_dir is None:
            new_dir.make_folder()
        else:
            staging_dir.rename_to(new_dir)
        register_owned_folder(new_dir)
        for generation in previous_generations:
            remove_if_owned(self._folder(generation))
        return new_dir

    def superseded(self) -> list[str]:
        """List inactive directories left by earlier runs, for a retention policy to delete."""
        return [self._folder(generation).path for generation in self._numbers()[:-1]]
