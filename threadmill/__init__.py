"""PySpark feeds, write paths, streams and analytics for a link-sharing forum."""

from threadmill.forum import Forum
from threadmill.session import build_session
from threadmill.sources.dataset import Dataset

__all__ = ["Dataset", "Forum", "build_session"]
