"""Readers and writers: tables, folders, shapefiles, images and JSON features."""
