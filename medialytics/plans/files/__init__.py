"""File listings: the cloud mount, symlinks, disk usage and backups."""
