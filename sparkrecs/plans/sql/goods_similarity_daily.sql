-- The daily job publishes exactly the newest day's neighbour lists.
{similar_goods}
