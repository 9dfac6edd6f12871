"""DataFrame -> DataFrame building blocks: sketches, rankings and scans."""
