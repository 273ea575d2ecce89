FROM versions
