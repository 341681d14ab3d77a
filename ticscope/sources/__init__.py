"""Reading and writing tables: uploads, the versioned warehouse and file layouts."""
