"""Byte layouts of the file formats, used inside the tasks of `landloom.sources`."""
