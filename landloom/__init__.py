"""Convert large labelled polygon layers to classified rasters and vector tiles with Spark."""

from landloom.model import Extent, Grid, TileScheme

__all__ = ["Extent", "Grid", "TileScheme"]
