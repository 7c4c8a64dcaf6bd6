"""End-to-end jobs: catalog build, daily cleaning, and the nearest-station search."""
