"""Sync, bulk read/write and search jobs for form documents in keyed stores."""
