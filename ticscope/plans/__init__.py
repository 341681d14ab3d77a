"""Reports and analyses over the stored model, and the jobs that publish them."""
