"""SQL expressions for manipulating landing file paths."""


def base_name(path: str) -> str:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def dir_name(path: str) -> str:
    """Return the part of the path before the last slash."""
    return f"left({path}, length({path}) - length({base_name(path)}) - 1)"


def normalize_file_name(path: str) -> str:
    """Return the name under which a file's records are stored: its base name with 'Current' removed."""
    return f"replace({base_name(path)}, 'Current', '')"


def archive_path(path: str) -> str:
    """Return the archive path for a processed file."""
    return f"replace({path}, 'Current', 'Archive')"
