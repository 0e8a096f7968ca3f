"""Reports that track tag orders through logistics to activation."""
