"""Small NumPy estimators fitted on one product's weekly rows.

These run inside a grouped Spark task (one product's panel, a few hundred
rows), so each is a short routine on dense arrays. Linear models use an
unpenalised intercept and unscaled features.
"""

from __future__ import annotations

import numpy as np


def _center(X: np.ndarray, y: np.ndarray):
    x_mean = X.mean(axis=0)
    y_mean = float(y.mean())
    return X - x_mean, y - y_mean, x_mean, y_mean


def fit_ols(X: np.ndarray, y: np.ndarray):
    """Least squares; the minimum-norm solution when a feature is constant."""
    Xc, yc, xm, ym = _center(X, y)
    coef = np.linalg.lstsq(Xc, yc, rcond=None)[0]
    return coef, ym - float(xm @ coef)


def fit_ridge(X: np.ndarray, y: np.ndarray, alpha: float):
    """Minimise ``RSS + alpha * ||w||^2``."""
    Xc, yc, xm, ym = _center(X, y)
    gram = Xc.T @ Xc + alpha * np.eye(X.shape[1])
    coef = np.linalg.solve(gram, Xc.T @ yc)
    return coef, ym - float(xm @ coef)


def _soft(value: float, threshold: float) -> float:
    return float(np.sign(value)) * max(abs(value) - threshold, 0.0)


def _kkt_solution(G, c, l1, l2, w):
    """Exact optimum on the current support and signs, if it satisfies the KKT conditions."""
    active = np.flatnonzero(w != 0)
    exact = np.zeros_like(w)
    if active.size:
        signs = np.sign(w[active])
        block = G[np.ix_(active, active)] + l2 * np.eye(active.size)
        try:
            exact[active] = np.linalg.solve(block, c[active] - l1 * signs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(exact[active]) != signs):
            return None
    grad = c - G @ exact - l2 * exact
    inactive = np.ones(w.size, dtype=bool)
    inactive[active] = False
    inactive &= np.diag(G) > 0
    if np.any(np.abs(grad[inactive]) > l1 * (1 + 1e-9) + 1e-15):
        return None
    return exact


def fit_elastic_net(X: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float = 1.0,
                    tol: float = 1e-12, max_sweeps: int = 100_000):
    """Minimise ``RSS/2n + alpha*l1_ratio*||w||_1 + alpha*(1-l1_ratio)*||w||^2/2``.

    Cyclic coordinate descent on the centred Gram matrix (Friedman, Hastie and
    Tibshirani, 2010). Every few sweeps the current support is solved exactly
    and accepted once it meets the optimality conditions. ``l1_ratio=1`` is
    the Lasso. Features constant on the training rows keep a zero weight. A fit
    that does not converge raises an error.
    """
    Xc, yc, xm, ym = _center(X, y)
    n, p = Xc.shape
    G = Xc.T @ Xc / n
    c = Xc.T @ yc / n
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    diag = np.diag(G)
    w = np.zeros(p)
    for sweep in range(1, max_sweeps + 1):
        largest_step = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = c[j] - G[j] @ w + diag[j] * w[j]
            new = _soft(rho, l1) / (diag[j] + l2)
            largest_step = max(largest_step, abs(new - w[j]))
            w[j] = new
        if sweep % 20 == 0 or largest_step <= tol:
            exact = _kkt_solution(G, c, l1, l2, w)
            if exact is not None:
                w = exact
                break
        if largest_step <= tol * (1.0 + float(np.abs(w).max())):
            break
    else:
        raise ArithmeticError(f"no optimum within {max_sweeps} sweeps (alpha={alpha}, l1_ratio={l1_ratio})")
    return w, ym - float(xm @ w)


def _best_split(xs: np.ndarray, ws: np.ndarray, wys: np.ndarray):
    """Best (feature, threshold) from per-feature sorted values, weights and weighted targets.

    Columns of the (rows x features) inputs are each sorted by that feature;
    the split maximising the weighted squared-error reduction wins, ties going
    to the first feature, then the lowest threshold.
    """
    m = xs.shape[0]
    left_w = np.cumsum(ws, axis=0)[:-1]
    left_s = np.cumsum(wys, axis=0)[:-1]
    total_w, total_s = left_w[-1, 0] + ws[-1, 0], left_s[-1, 0] + wys[-1, 0]
    right_w, right_s = total_w - left_w, total_s - left_s
    valid = (xs[1:] > xs[:-1]) & (left_w > 0) & (right_w > 0)
    if not valid.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(valid, left_s ** 2 / left_w + right_s ** 2 / right_w, -np.inf)
    feature, pos = divmod(int(np.argmax(gain.T)), m - 1)
    threshold = 0.5 * (xs[pos, feature] + xs[pos + 1, feature])
    # Neighbouring values can be so close that their midpoint rounds up to the larger one.
    if threshold >= xs[pos + 1, feature]:
        threshold = xs[pos, feature]
    return feature, float(threshold)


def grow_tree(X: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int, order: np.ndarray | None = None):
    """A depth-limited squared-error regression tree as flat node arrays.

    ``order`` (each column of X argsorted) can be passed when many trees are
    grown on the same rows; each node keeps its rows sorted per feature by
    filtering its parent's order, so no node sorts again.
    """
    n, p = X.shape
    if order is None:
        order = np.argsort(X, axis=0, kind="stable")
    cols = np.arange(p)
    wy = weight * y
    feature, threshold, left, right, value = [], [], [], [], []

    def build(node_order: np.ndarray, depth: int) -> int:
        node = len(feature)
        rows = node_order[:, 0]
        wi, yi = weight[rows], y[rows]
        mean = float((wi * yi).sum() / wi.sum())
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(mean)
        if depth >= max_depth or rows.size < 2 or float((wi * (yi - mean) ** 2).sum()) <= 1e-12:
            return node
        split = _best_split(X[node_order, cols], weight[node_order], wy[node_order])
        if split is None:
            return node
        f, t = split
        to_left = np.zeros(n, dtype=bool)
        to_left[rows[X[rows, f] <= t]] = True
        flags = to_left[node_order.T]
        n_left = int(flags[0].sum())
        feature[node], threshold[node] = f, t
        left[node] = build(node_order.T[flags].reshape(p, n_left).T, depth + 1)
        right[node] = build(node_order.T[~flags].reshape(p, rows.size - n_left).T, depth + 1)
        return node

    build(order, 0)
    return (np.array(feature), np.array(threshold), np.array(left), np.array(right),
            np.array(value), max_depth)


def predict_tree(tree, X: np.ndarray) -> np.ndarray:
    feature, threshold, left, right, value, depth = tree
    node = np.zeros(X.shape[0], dtype=np.int64)
    rows = np.arange(X.shape[0])
    for _ in range(depth):
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            break
        x = X[rows, np.where(internal, f, 0)]
        nxt = np.where(x <= threshold[node], left[node], right[node])
        node = np.where(internal, nxt, node)
    return value[node]


def _grow_forest(X: np.ndarray, y: np.ndarray, weights: np.ndarray, max_depth: int):
    """Grow all trees of a forest together, one depth level at a time.

    ``weights[t, i]`` is how often row i is in tree t's bootstrap sample. The
    sampled (tree, row) instances are kept in one order per feature, by node
    and then by value. Running sums within each node give the squared-error
    reduction of every threshold of every node of every tree in a few array
    passes, and a split parts its node's instances without sorting them again.
    """
    tree_of, row_of = np.nonzero(weights)
    w = weights[tree_of, row_of].astype(float)
    wy = w * y[row_of]
    wyy = wy * y[row_of]
    both = w + 1j * wy  # as complex numbers, weights and targets are summed in one pass
    instance = np.zeros(weights.shape, dtype=np.int64)
    instance[tree_of, row_of] = np.arange(w.size)
    orders = [instance[:, ranked].take(np.flatnonzero(weights[:, ranked]))
              for ranked in np.argsort(X, axis=0, kind="stable").T]
    values = X.T[:, row_of]
    alive, node, counts = np.arange(w.size), tree_of, np.bincount(tree_of)
    levels, known = [], 0
    for depth in range(max_depth + 1):
        k = counts.size
        known += k
        total_w, total_s = np.bincount(node, w[alive], k), np.bincount(node, wy[alive], k)
        feature, threshold, left, right = np.full(k, -1), np.zeros(k), np.full(k, -1), np.full(k, -1)
        levels.append((feature, threshold, left, right, total_s / total_w))
        if depth == max_depth:
            break
        starts = counts.cumsum() - counts
        last, place = starts + counts - 1, np.repeat(np.arange(k), counts)
        all_w, all_s = total_w.take(place), total_s.take(place)
        gains, best_gain = [], np.full(k, -np.inf)
        for f, order in enumerate(orders):
            entry = both.take(order)
            sums = entry.cumsum()
            sums -= np.repeat(sums[starts] - entry[starts], counts)
            left_w, gain = sums.real.copy(), sums.imag.copy()
            right_w, right_s = all_w - left_w, all_s - gain
            right_w[last] = 1.0
            gain *= gain
            gain /= left_w
            right_s *= right_s
            right_s /= right_w
            gain += right_s
            x = values[f].take(order)
            gain[np.flatnonzero(x[1:] == x[:-1])] = -np.inf
            gain[last] = -np.inf
            gains.append(gain)
            top = np.maximum.reduceat(gain, starts)
            # A later feature must beat the best so far by more than rounding noise.
            better = top > best_gain + np.where(np.isfinite(best_gain), 1e-12 * np.abs(best_gain), 0.0)
            best_gain[better], feature[better] = top[better], f
        feature[np.bincount(node, wyy[alive], k) / total_w - (total_s / total_w) ** 2 <= 1e-12] = -1
        split = np.flatnonzero(feature >= 0)
        if split.size == 0:
            break
        for f in np.unique(feature[split]):
            hits = np.flatnonzero(gains[f] == np.where(feature == f, best_gain, np.nan).take(place))
            hits = hits[np.unique(place[hits], return_index=True)[1]]
            threshold[feature == f] = _between(values[f, orders[f][hits]], values[f, orders[f][hits + 1]])
        child = np.full(k, -1)
        child[split] = 2 * np.arange(split.size)
        left[split], right[split] = known + child[split], known + child[split] + 1
        moving = np.flatnonzero(child.take(node) >= 0)
        alive, node = alive.take(moving), node.take(moving)
        goes_right = values[feature.take(node), alive] > threshold.take(node)
        node = child.take(node) + goes_right
        side = np.full(w.size, -1, dtype=np.int8)
        side[alive] = goes_right
        counts = np.bincount(node, minlength=2 * split.size)
        starts = counts.cumsum() - counts
        # Nodes hold the same instances in every order, so each side goes to the same places in all of them.
        places = [np.repeat(starts[s::2], counts[s::2]) + _numbered(counts[s::2]) for s in (0, 1)]
        for f, order in enumerate(orders):
            moved = side.take(order)
            orders[f] = np.empty(alive.size, dtype=np.int64)
            for s in (0, 1):
                orders[f][places[s]] = order.take(np.flatnonzero(moved == s))
    return tuple(map(np.concatenate, zip(*levels)))


def _between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Thresholds that part neighbouring values."""
    middle = 0.5 * (low + high)
    # Neighbouring values can be so close that their midpoint rounds up to the larger one.
    return np.where(middle >= high, low, middle)


def _numbered(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the consecutive groups of these sizes."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


def fit_predict_forest(X, y, X_new, n_trees: int, max_depth: int, seed: int) -> np.ndarray:
    """Average of bootstrapped squared-error trees using all features (Breiman, 2001)."""
    rng = np.random.default_rng(seed)
    n = y.size
    draws = rng.integers(0, n, size=(n_trees, n))
    weights = np.zeros((n_trees, n))
    np.add.at(weights, (np.repeat(np.arange(n_trees), n), draws.ravel()), 1.0)
    feature, threshold, left, right, value = _grow_forest(X, y, weights, max_depth)
    m = X_new.shape[0]
    node = np.repeat(np.arange(n_trees)[:, None], m, axis=1)
    cols = np.broadcast_to(np.arange(m), (n_trees, m))
    for _ in range(max_depth):
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            break
        x = X_new[cols, np.where(internal, f, 0)]
        nxt = np.where(x <= threshold[node], left[node], right[node])
        node = np.where(internal, nxt, node)
    return value[node].mean(axis=0)


def fit_predict_boosting(X, y, X_new, n_trees: int, max_depth: int, rate: float) -> np.ndarray:
    """Squared-error gradient boosting from the mean (Friedman, 2001).

    The trees are those of ``grow_tree``, but all nodes of a level are split at
    once. Each keeps the common order of rows per feature, in which rows of
    other nodes count as zero. A node that is not split hands all its rows to
    its left child. New rows pass through all trees together at the end.
    """
    n, p = X.shape
    order = np.argsort(X, axis=0, kind="stable").T.copy()
    ranked = np.take_along_axis(X.T, order, axis=1)
    cut_feature, cut_place = np.nonzero(ranked[:, 1:] > ranked[:, :-1])
    cut_value = ranked[cut_feature, cut_place]
    cuts, flat, by_first = cut_feature * n + cut_place, order.ravel(), order[0]
    columns = np.ascontiguousarray(X.T)
    levels = max_depth if cuts.size else 0
    rows, slots = np.arange(n), np.arange(2 ** levels)
    start = float(y.mean())
    fitted = np.full(n, start)
    nodes = np.zeros((n_trees, levels + 1, n), dtype=np.int64)
    chosen = np.full((n_trees, levels, slots.size), -1)
    values = np.zeros((n_trees, slots.size))
    entry = np.ones(n, dtype=complex) * 1j  # as complex numbers, residuals and rows are summed in one pass
    for tree in range(n_trees):
        rest = y - fitted
        entry.real = rest
        node = nodes[tree, 0]
        for depth in range(levels):
            k = 2 ** depth
            by_node = np.zeros(n * k, dtype=complex)
            by_node[rows * k + node] = entry
            sums = by_node.reshape(n, k).take(flat, axis=0).reshape(p, n, k).cumsum(axis=1)
            total_s, total_w = sums[0, -1].real, sums[0, -1].imag
            at_cuts = sums.reshape(p * n, k).take(cuts, axis=0)
            gain, left_w = at_cuts.real.copy(), at_cuts.imag.copy()
            right_s, right_w = total_s - gain, total_w - left_w
            with np.errstate(divide="ignore", invalid="ignore"):
                gain *= gain
                gain /= left_w
                right_s *= right_s
                right_s /= right_w
                gain += right_s
                off = rest - (total_s / total_w).take(node)
            np.putmask(gain, left_w * right_w == 0, -np.inf)
            best = gain.argmax(axis=0)
            split = (gain[best, slots[:k]] > -np.inf) & (np.bincount(node, off * off, k) > 1e-12)
            chosen[tree, depth, :k] = np.where(split, best, -1)
            limit = np.where(split, cut_value.take(best), np.inf)
            x = columns.take((cut_feature.take(best) * n).take(node) + rows)
            node = np.add(2 * node, x > limit.take(node), out=nodes[tree, depth + 1])
        leaf = node.take(by_first)
        grouped = leaf.argsort(kind="stable")
        counts = np.bincount(leaf, minlength=slots.size)
        padded = np.zeros(n + slots.size)  # a zero before each leaf's rows, so that no leaf is empty
        padded[rows + 1 + leaf.take(grouped)] = rest.take(by_first.take(grouped))
        values[tree] = np.add.reduceat(padded, counts.cumsum() - counts + slots) / np.maximum(counts, 1)
        fitted += rate * values[tree].take(node)
    trees, new_rows = np.arange(n_trees)[:, None], np.arange(len(X_new))
    at = np.zeros((n_trees, len(X_new)), dtype=np.int64)
    for depth in range(levels):
        cut = chosen[:, depth, :2 ** depth]
        low, feature = cut_value[cut], cut_feature[cut]
        x = columns[feature]
        later = (nodes[:, depth, None] == slots[:2 ** depth, None]) & (x > low[:, :, None])
        threshold = np.where(cut < 0, np.inf, _between(low, np.where(later, x, np.inf).min(axis=2)))
        at = 2 * at + (X_new[new_rows, feature[trees, at]] > threshold[trees, at])
    return np.vstack([np.full(len(X_new), start), rate * values[trees, at]]).sum(axis=0)


def fit_predict(model: str, X_train, y_train, X_test, params: dict):
    """Fit ``model`` on the training rows; return test predictions and the price coefficient.

    The price coefficient (the first feature, ``log_p``) is the elasticity; tree
    models have none and return ``None``.
    """
    if model == "OLS":
        coef, b = fit_ols(X_train, y_train)
    elif model == "Ridge":
        coef, b = fit_ridge(X_train, y_train, params["ridge_alpha"])
    elif model == "Lasso":
        coef, b = fit_elastic_net(X_train, y_train, params["lasso_alpha"], 1.0)
    elif model == "ElasticNet":
        coef, b = fit_elastic_net(X_train, y_train, params["enet_alpha"], params["enet_l1_ratio"])
    elif model == "RandomForest":
        pred = fit_predict_forest(X_train, y_train, X_test, params["forest_trees"],
                                  params["forest_depth"], params["seed"])
        return pred, None
    elif model == "GradientBoosting":
        pred = fit_predict_boosting(X_train, y_train, X_test, params["boosting_trees"],
                                    params["boosting_depth"], params["boosting_rate"])
        return pred, None
    else:
        raise ValueError(f"unknown model {model!r}")
    return X_test @ coef + b, float(coef[0])
