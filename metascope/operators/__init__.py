"""DataFrame-to-DataFrame operators; callers own the session and the inputs."""

from metascope.operators import ddl, hierarchy, multisearch, search, usage

__all__ = ["ddl", "hierarchy", "multisearch", "search", "usage"]
