"""Locate, read and write tables on any file system that Spark supports."""

from larder.sources.dataset import Dataset
from larder.sources.output import Output
from larder.sources.periods import Period
from larder.sources.releases import Releases

__all__ = ["Dataset", "Output", "Period", "Releases"]
